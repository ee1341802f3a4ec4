"""Unit tests for the generic operators, with inputs chosen to catch naive implementations."""

import math
import statistics

import pytest

from shelfcast.functions import categorical, numeric
from shelfcast.functions.sql import literal
from shelfcast.operators import distributions, imputation, ranks
from shelfcast.operators.group_features import dispersion, fit_group_features, statistic
from shelfcast.operators.one_hot import OneHot
from shelfcast.operators.scoring import regression_scores
from shelfcast.operators.splits import Folds, align_columns
from shelfcast.operators.step import apply_steps, load_steps, save_steps
from shelfcast.operators.target_encoding import TargetTotals
from tests.support import column, table_with_row_ids, table

FOLDS = Folds("fold", 2)


def make_values_df(spark, values):
    return table_with_row_ids(
        spark, "key string, x double", [("k", value) for value in values]
    )


def evaluate_expression(spark, expression, data_type, inputs):
    df = table_with_row_ids(spark, f"x {data_type}", [(value,) for value in inputs])
    return column(df.selectExpr("row_id", f"{expression} AS y"), "y")


@pytest.fixture
def labelled(spark):
    records = [
        ("a", 0, 1),
        ("a", 1, 3),
        ("b", 0, 8),
        ("a", None, None),
        ("z", None, None),
    ]
    return table_with_row_ids(spark, "key string, fold int, target double", records)


@pytest.mark.parametrize(
    "value", ["it's \\n ${x} %", 0.1 + 0.2, -5e-324, math.inf, 7, True, None]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_recoding_matches_whole_values_exactly(spark):
    recode_expr = categorical.recode("x", {"LF": "Low Fat"})
    inputs = ["LF", "lf", "LF ", None]
    assert evaluate_expression(spark, recode_expr, "string", inputs) == [
        "Low Fat",
        *inputs[1:],
    ]


def test_cross_key_encodes_null_parts_as_nan(spark):
    key_expr = categorical.cross_key([categorical.category_from_id("x"), "x"])
    assert evaluate_expression(spark, key_expr, "string", ["Ø🛒9", None]) == [
        "Ø🛒_Ø🛒9",
        "nan_nan",
    ]


@pytest.mark.parametrize(
    ("expression", "inputs", "expected"),
    [
        (numeric.safe_sqrt("x"), [4.0, -1.0], [2.0, None]),
        (numeric.log1p("x"), [0.0, -1.0], [0.0, None]),
        (numeric.square("x"), [-3.0, 1e200], [9.0, None]),
        (numeric.ratio("1", "x"), [0.0, -0.001], [1000.0, None]),
        (numeric.age("int(x)", 2026), [2031.0, -(2.0**31)], [-5, None]),
    ],
)
def test_undefined_arithmetic_returns_null(spark, expression, inputs, expected):
    assert evaluate_expression(spark, expression, "double", inputs) == expected


def test_median_cascade_includes_previously_imputed_values(spark, out):
    records = zip(
        "aaabcdef", "TTTTTTUV", [10, None, None, 20, 30, None, None, 40], strict=True
    )
    df = table_with_row_ids(spark, "item string, kind string, x double", records)
    step = imputation.fit_median_cascade(
        df, "x", {"item": "item", "kind": "kind"}, origin="how"
    )
    save_steps([step], out)
    imputed = apply_steps(df, load_steps(out))
    assert column(imputed, "x") == [10, 10, 10, 20, 30, 10, 10, 40]
    assert column(imputed, "how")[1:7] == [
        "item",
        "item",
        "given",
        "given",
        "kind",
        "overall",
    ]


def test_imputed_mean_includes_placeholder_values(spark):
    records = [("T", 0), ("T", 0.25), ("T", 0.5), ("T", None), ("U", 0), (None, 0)]
    df = table_with_row_ids(spark, "key string, x double", records)
    imputed = imputation.fit_placeholder_mean(df, "x", "key").apply(df)
    assert column(imputed, "x") == [0.25, 0.25, 0.5, None, 0, None]


def test_first_non_null_value_backfills_earlier_rows(spark):
    records = [("p", None), ("p", "Medium"), ("p", "High"), ("q", None)]
    df = table_with_row_ids(spark, "key string, x string", records)
    first_values = imputation.first_non_null_by_key(df, "x", "key", ["row_id"])
    imputed = imputation.fit_lookup_fill(first_values, "x", "key", "Small").apply(df)
    assert column(imputed, "x") == ["Medium", "Medium", "High", "Small"]


def test_single_value_group_has_zero_dispersion(spark):
    df = table_with_row_ids(
        spark, "key string, x double", [("T", 1), ("T", 3), ("U", 5), (None, 1)]
    )
    result = fit_group_features(df, {"y": dispersion("x", "key")}).apply(df)
    assert column(result, "y") == pytest.approx([0.706753, 0.706753, 0, None], abs=1e-6)


def test_ties_get_average_rank(spark):
    df = make_values_df(spark, [10, 20, 20, 30, None])
    ranked = ranks.fit_percentile_rank(df, "x", ["key"], "y").apply(df)
    assert column(ranked, "y") == [0.25, 0.625, 0.625, 1, None]


@pytest.mark.parametrize("fanout", [3, 256])
def test_unseen_value_is_ranked_between_adjacent_values(spark, fanout):
    train_values = {
        "long": [float(i // 2 * 3 + i % 7 // 6) for i in range(70)],
        "one": [5.0],
    }
    train_df = table_with_row_ids(
        spark,
        "key string, x double",
        [(k, x) for k in train_values for x in train_values[k]],
    )
    queries = [
        (key, x)
        for key in (*train_values, "new", None)
        for x in (None, -1e9, *range(110), 1e9)
    ]
    steps = ranks.fit_indexed_percentile_rank(train_df, "x", ["key"], "y", fanout)

    def compute_expected_rank(key, x):
        if key not in train_values or x is None:
            return None
        n_below = sum(value < x for value in train_values[key])
        n_ties = train_values[key].count(x)
        return min(1, (n_below + (n_ties + 1) / 2) / len(train_values[key]))

    ranked = apply_steps(
        table_with_row_ids(spark, "key string, x double", queries), steps
    )
    assert column(ranked, "y") == [compute_expected_rank(*query) for query in queries]


@pytest.mark.parametrize(
    ("numbers", "n_bins", "expected"),
    [
        ([1, 2, 3, 4, 5, None], 2, [0, 0, 0, 1, 1, None]),
        ([1, 1, 1, 2, 3], 4, [0, 0, 0, 0, 1]),
        ([7, 7], 10, [None, None]),
        (range(91), 10, [0, *(i // 9 for i in range(90))]),
    ],
)
def test_quantile_bins_are_right_closed(spark, numbers, n_bins, expected):
    df = make_values_df(spark, numbers)
    assert (
        column(ranks.fit_quantile_bins(df, "x", "y", n_bins).apply(df), "y") == expected
    )


def test_target_encoding_is_out_of_fold(labelled):
    encoded = (
        TargetTotals.fit(labelled, ["key"], folds=FOLDS).encoding().apply(labelled)
    )
    assert column(encoded, "key_te") == pytest.approx([83 / 21, 81 / 21, 4, 84 / 22, 4])


@pytest.mark.parametrize(
    ("folds", "middles", "counts"),
    [
        (None, [2, 2, 8, 2, None], [2, 2, 1, 2, 0]),
        (FOLDS, [3, 1, None, 2, None], [1, 1, 0, 2, 0]),
    ],
)
def test_label_statistics(labelled, folds, middles, counts):
    features = {
        name: statistic(name, "target", "key") for name in ("avg", "median", "count")
    }
    result = fit_group_features(labelled, features, folds).apply(labelled)
    assert column(result, "avg") == column(result, "median") == middles
    assert column(result, "count") == counts


def test_one_hot_encodes_first_and_unseen_levels_as_zeros(spark):
    df = table_with_row_ids(
        spark, "x string", [("b",), ("a",), ("c.d",), (None,), ("new",)]
    )
    one_hot = OneHot.fit(df.filter("row_id < 4"), ["x"])
    encoded = (
        one_hot.step().apply(df).selectExpr("row_id", f"{one_hot.dense_flags()} AS y")
    )
    assert column(encoded, "y") == [[1, 0], [0, 0], [0, 1], [0, 0], [0, 0]]
    assert sorted(one_hot.flag_table().collect()) == [(0, "x_b"), (1, "x_c.d")]
    wide_df = one_hot.as_columns(df)
    assert wide_df.columns == ["row_id", "x_b", "x_c.d"]
    assert column(wide_df, "x_c.d") == [0, 0, 1, 0, 0]


def test_align_columns_adds_drops_and_reorders(spark):
    reference_df = table(spark, "a int, b int, c int", []).toDF("x_a", "x_b.c", "x_d")
    df = table(spark, "a int, b int, c int", [(7, 8, 9)]).toDF("x_d", "x_new", "x_b.c")
    assert align_columns(df, reference_df).first().asDict() == {
        "x_a": 0,
        "x_b.c": 9,
        "x_d": 7,
    }


def test_regression_scores(spark):
    df = table(
        spark, "target double, prediction double", [(1, 1), (2, 2), (3, 4), (4, 3)]
    )
    assert tuple(regression_scores(df).first()) == pytest.approx(
        (4, 0.5, 0.5**0.5, 0.6)
    )
    constant_df = table(spark, "target double, prediction double", [(0.1, 1)] * 27)
    assert regression_scores(constant_df).first().r2 is None


@pytest.mark.parametrize(
    ("numbers", "edges", "counts"),
    [([0, 1, 2, 3, 4], [0, 2], [2, 3]), ([5, 5], [4.5, 5], [0, 2]), ([None], [], [])],
)
def test_last_histogram_bin_includes_maximum(spark, numbers, edges, counts):
    bins = distributions.histogram(make_values_df(spark, numbers), "x", n_bins=2)
    assert column(bins, "bin_low", order="bin_no") == edges
    assert column(bins, "n_rows", order="bin_no") == counts


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1, 2, 3, 4, 100], [(5, 2, 3, 4, 1, 4, 1)]),
        ([0, 100, 100, 100], [(4, 75, 100, 100, 75, 100, 1)]),
        ([None], []),
    ],
)
def test_whiskers_end_between_quartiles_and_iqr_fences(spark, numbers, expected):
    assert (
        distributions.box_summary(make_values_df(spark, numbers), "x").collect()
        == expected
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    records = [
        (0.1, 1, 1, None),
        (0.1, 3, 2, None),
        (0.1, 2, 3, None),
        (0.1, 100, None, 5),
    ]
    df = table(spark, "x double, y double, z double, w double", records)
    actual = {
        row[:2]: row[2:] for row in distributions.correlations(df, df.columns).collect()
    }
    assert len(actual) == 16
    assert actual["y", "z"] == actual["z", "y"] == (3, pytest.approx(0.5))
    assert (actual["x", "y"], actual["z", "w"], actual["w", "w"]) == (
        (4, None),
        (0, None),
        (1, None),
    )


def test_correlations_pool_rows_across_null_patterns(spark):
    """`y` is constant within each null pattern, and `x` has a large offset."""
    base_records = [(1, 2, 7), (2, 2, 7), (4, 5, None), (8, 5, None), (9, None, 3)]
    records = [(1e9 + x, y, z, None) for x, y, z in base_records]
    matrix = distributions.correlations(
        table(spark, "x double, y int, z int, blank double", records),
        ["x", "y", "z", "blank"],
    ).collect()
    actual = {(a, b): (n_rows, value) for a, b, n_rows, value in matrix}
    assert len(matrix) == 16 and all(actual[a, b] == actual[b, a] for a, b in actual)
    assert actual["x", "y"] == (
        4,
        pytest.approx(statistics.correlation([1, 2, 4, 8], [2, 2, 5, 5])),
    )
    assert actual["x", "z"] == (
        3,
        pytest.approx(statistics.correlation([1, 2, 9], [7, 7, 3])),
    )
    assert actual["x", "x"] == (5, 1.0)
    assert actual["y", "z"] == (2, None)
    assert actual["x", "blank"] == actual["blank", "blank"] == (0, None)
