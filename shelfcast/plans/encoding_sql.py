"""DuckDB reference queries that independently verify the encoding jobs on the same tables.

Each `SELECT_...` reads a relation called `listings`, which may hold raw or cleaned rows.
"""

from shelfcast.plans.features_sql import SELECT_CODES, SELECT_PRICE_DECILES, per
from shelfcast.plans.inputs_sql import LISTINGS, WITH_LISTINGS

_HASH = "('0x' || substring(md5('42:' || row_id), 1, 8))::BIGINT"
_ROWS_WITH_FOLDS = f"""
(SELECT *, CASE WHEN split = 'train' THEN {_HASH} % 5 END AS fold, avg(target) OVER () AS prior
 FROM listings)"""
_WITH_LABELLED = (
    f"WITH listings AS (SELECT * FROM ({LISTINGS}) WHERE target IS NOT NULL)"
)
_COMPARED_KEYS = ("outlet_id", "item_type", "item_id")

ERROR_METRICS = """
avg(abs(target - prediction)) AS mae, sqrt(avg((target - prediction) ** 2)) AS rmse,
CASE WHEN min(target) < max(target)
     THEN 1 - avg((target - prediction) ** 2) / var_pop(target) END AS r2"""


def _out_of_fold_aggregate_sql(aggregate: str, key: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
    window = f"PARTITION BY {key} ORDER BY fold {frame}"
    return f"CASE WHEN {key} IS NOT NULL THEN {aggregate} OVER ({window}) END"


def _target_encoding_sql(key: str, smoothing: int = 20) -> str:
    total, count = (
        _out_of_fold_aggregate_sql(f"{agg_func}(target)", key)
        for agg_func in ("sum", "count")
    )
    return f"(coalesce({total}, 0) + {smoothing} * prior) / (coalesce({count}, 0) + {smoothing})"


def _label_statistics_sql(window_agg) -> str:
    return f"""
SELECT split, row_id, {window_agg("avg(target)", "outlet_id")} AS outlet_y_mean,
       {window_agg("stddev_samp(target)", "outlet_id")} AS outlet_y_std,
       {window_agg("median(target)", "outlet_id")} AS outlet_y_median,
       {window_agg("avg(target)", "item_type")} AS type_y_mean,
       {window_agg("stddev_samp(target)", "item_type")} AS type_y_std,
       {window_agg("avg(target)", "item_id")} AS item_y_mean,
       coalesce({window_agg("stddev_samp(target)", "item_id")}, 0) AS item_y_std,
       coalesce({window_agg("count(target)", "item_id")}, 0) AS item_y_count
FROM {_ROWS_WITH_FOLDS}"""


SELECT_TARGET_ENCODINGS = f"""
SELECT split, row_id, {_target_encoding_sql("outlet_id")} AS outlet_id_te,
       {_target_encoding_sql("item_type")} AS item_type_te, {_target_encoding_sql("outlet_type")} AS outlet_type_te,
       {_target_encoding_sql("item_cat")} AS item_cat_te, {_target_encoding_sql("outlet_tier")} AS outlet_tier_te,
       {_target_encoding_sql("price_bin")} AS price_bin_te
FROM {_ROWS_WITH_FOLDS} JOIN ({SELECT_CODES}) USING (split, row_id)
               JOIN ({SELECT_PRICE_DECILES}) USING (split, row_id)"""

SELECT_CROSS_ENCODING = f"""
SELECT split, row_id, cat_x_outlet, {_target_encoding_sql("cat_x_outlet")} AS cat_x_outlet_te
FROM {_ROWS_WITH_FOLDS} JOIN ({SELECT_CODES}) USING (split, row_id)"""

SELECT_LABEL_STATISTICS = _label_statistics_sql(per)
SELECT_HELD_OUT_LABEL_STATISTICS = _label_statistics_sql(_out_of_fold_aggregate_sql)

ASSIGNED_FOLDS = f"""
SELECT row_id, ({_HASH} % 5)::INT AS fold_5, ({_HASH} % 10)::INT AS fold_10 FROM train_rows
"""
OUT_OF_FOLD_ENCODINGS = WITH_LISTINGS + SELECT_TARGET_ENCODINGS
CROSS_ENCODING = WITH_LISTINGS + SELECT_CROSS_ENCODING
LABEL_STATISTICS = WITH_LISTINGS + SELECT_LABEL_STATISTICS
OUT_OF_FOLD_LABEL_STATISTICS = WITH_LISTINGS + SELECT_HELD_OUT_LABEL_STATISTICS

TEST_ROW_ENCODINGS = f"""
SELECT row_id, outlet_id_te, item_type_te, outlet_type_te, outlet_tier_te, item_cat_te
FROM ({OUT_OF_FOLD_ENCODINGS}) WHERE split = 'test'
"""

ENCODING_ERROR_BY_OUTLET_TYPE = f"""
{_WITH_LABELLED}
SELECT outlet_type, count(*) AS n_rows, {ERROR_METRICS}
FROM (SELECT *, {_target_encoding_sql("outlet_id")} AS prediction FROM {_ROWS_WITH_FOLDS})
WHERE outlet_type IS NOT NULL GROUP BY outlet_type
"""

_SMOOTHING_SCORES = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, {smoothing} AS smoothing, {ERROR_METRICS}
        FROM (SELECT target, {_target_encoding_sql(key, smoothing)} AS prediction FROM folded)"""
    for key in _COMPARED_KEYS
    for smoothing in (1, 5, 20, 100, 500)
)

SMOOTHING_SWEEP = f"""
{_WITH_LABELLED}, folded AS {_ROWS_WITH_FOLDS}
SELECT key_column, smoothing, mae, rmse,
       row_number() OVER (PARTITION BY key_column ORDER BY round(mae, 9), smoothing) = 1 AS is_best
FROM ({_SMOOTHING_SCORES})
"""

LABEL_LEAKAGE = _WITH_LABELLED + " UNION ALL ".join(f"""
SELECT '{key}' AS key_column, count(DISTINCT {key}) AS n_groups,
       count(*) FILTER (size = 1) AS n_single,
       avg(abs(target - coalesce(in_sample, prior))) AS in_sample_mae,
       avg(abs(target - coalesce(held_out, prior))) AS oof_mae
FROM (SELECT *, {per("count(*)", key)} AS size, {per("avg(target)", key)} AS in_sample,
             {_out_of_fold_aggregate_sql("avg(target)", key)} AS held_out
      FROM {_ROWS_WITH_FOLDS})""" for key in _COMPARED_KEYS)
