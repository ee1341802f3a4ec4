"""Small synthetic input tables that cover edge cases."""

import math
import random

from shelfcast.schema import IMPORTED_MODELS

TEST_HEADER = "X1,X2,X3,X4,X5,X6,X7,X8,X9,X10,X11"
TRAIN_HEADER = f"{TEST_HEADER},Y"
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_WEIGHTS = [0.0, *NULL_AND_NON_FINITE]
EDGE_CASE_PRICES = [0.0, -0.0, -1.0, -24.9, *NULL_AND_NON_FINITE]
EDGE_CASE_ITEM_TYPES = [None, "", "tea", "乾物", "ｚ", "🛒", "Air"]
FAT_LABELS = ["Low Fat", "LF", "low fat", "Regular", "reg", "lf", "reg ", None]
OUTLET_TYPES = ["Grocery Store", "Supermarket Type2"]

# Edge-case and malformed lines of a labelled CSV, each with its expected error (None if valid).
LINE_VALIDATION_CASES = [
    ("A1,1.5,LF,0.1,Tea,20,S1,1999,Small,Tier 1,Grocery Store,7.5", None),
    ('"A,2"," 2.5 ","say ""hi""",4.25e-03, Tea ,+.5,S1, -7 ,"NA",N/A,"",5.', None),
    ("Ø🛒3,nan", None),
    (" ", None),
    ('"two\nlines",1', None),
    (",,,,,,,,,,,", None),
    ('"' + 'long ""text"" ' * 5_000 + '"', None),
    ("", None),
    ('A4,1,"cut inside a quo', "quoting"),
    ('A5,1,in"side', "quoting"),
    ('"A6" ,1', "quoting"),
    ("A7,1\r", "quoting"),
    ("A8,1,LF,0.1,Tea,20,S1,1999,Small,Tier 1,Kiosk,7.5,", "extra_fields"),
    ("A9,9.3kg", "number"),
    ('A10,"9,3"', "number"),
    ("A11,1e999", "number"),
    ("A12,Infinity", "number"),
    ("A13,1d", "number"),
    ("A14, NA", "number"),
    ("A15,1,LF,0.1,Tea,20,S1,1999.0", "number"),
    ("A16,1,LF,0.1,Tea,20,S1,2147483648", "number"),
    (TRAIN_HEADER, "number"),
]


def make_line_records(file_name, lines, first=0):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first)
    ]


def csv_lines():
    labelled = make_line_records(
        "a/train.csv", [TRAIN_HEADER, *(text for text, _ in LINE_VALIDATION_CASES)]
    )
    return [
        *labelled,
        *labelled[:5],
        *make_line_records(
            "b/test.csv", [TEST_HEADER, "B1,2", LINE_VALIDATION_CASES[0][0], "", "B2"]
        )
        * 2,
        *make_line_records(
            "c/semicolons.csv", [TRAIN_HEADER.replace(",", ";"), "C1;2", ""]
        ),
        *make_line_records("d/headless.csv", [TRAIN_HEADER, "D1,2"], first=1),
        *make_line_records("e/blank_header.csv", ["", "E1,2"]),
        *make_line_records("f/only_header.csv", [TEST_HEADER]),
    ]


def _make_listing(rng, row_id, outlets):
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    # Skew the keys: one product and one outlet each account for about a third of the rows.
    item = (
        "HOT1"
        if rng.random() < 0.35
        else f"{rng.choice(['GR', 'BV'])}{rng.randrange(60)}"
    )
    outlet = "S0" if rng.random() < 0.35 else rng.choice(outlets)
    item_type = maybe_replace(
        rng.choice(["Tea", "Rice", 'a, "b"']), *EDGE_CASE_ITEM_TYPES
    )
    weight_missing = item_type == "Air"
    size = maybe_replace(rng.choice(["Small", "Medium", "High", None]), "Tiny", "")
    return {
        "row_id": row_id,
        "item_id": (
            f"AIR{row_id}"
            if weight_missing
            else maybe_replace(item, None, "", "x", " GR1", "Ø🛒9")
        ),
        "item_weight": (
            None
            if weight_missing
            else maybe_replace(rng.randrange(40, 200) / 10, *EDGE_CASE_WEIGHTS)
        ),
        "fat_label": rng.choice(FAT_LABELS),
        "visibility": maybe_replace(
            rng.random() / 4, 0.0, 0.0, -0.0, *NULL_AND_NON_FINITE
        ),
        "item_type": item_type,
        "list_price": maybe_replace(rng.randrange(25, 300, 3) + 0.1, *EDGE_CASE_PRICES),
        "outlet_id": maybe_replace(outlet, None, "s1", f"ONLY{row_id % 7}"),
        "opened_year": maybe_replace(rng.randrange(1985, 2020), None, 2031, 0),
        "outlet_size": None if outlet == "S3" else size,
        "outlet_tier": maybe_replace(f"Tier {rng.randint(1, 3)}", None, "Tier 4"),
        "outlet_type": maybe_replace(rng.choice(OUTLET_TYPES), None, "nan", "Kiosk"),
    }


def _noiseless_target(listing):
    price = listing["list_price"]
    imputed_price = price if price is not None and math.isfinite(price) else 0.0
    return 5 + imputed_price / 100 - 2 * (listing["outlet_type"] == "Grocery Store")


def _make_predictions(rng, listing):
    predictions = {
        model: rng.gauss(_noiseless_target(listing), 0.3) for model in IMPORTED_MODELS
    }
    predictions["kernel_5"] = predictions["kernel_2"]
    if rng.random() < 0.03:
        predictions[rng.choice(["net_1", "knn_1"])] = rng.choice(
            NULL_AND_NON_FINITE[1:]
        )
    return {"row_id": listing["row_id"], **predictions}


def make_edge_case_tables(seed=7):
    """Return all input tables by name.

    Row IDs are sparse, unordered and sometimes negative, and overlap between train and test.
    """
    rng = random.Random(seed)
    outlets = ["S1", "S2", "S3"]
    train = [
        _make_listing(rng, row_id, outlets)
        for row_id in [2**62, *rng.sample(range(-50, 900), 399)]
    ]
    test = [
        _make_listing(rng, row_id, [*outlets, "NEW"])
        for row_id in rng.sample(range(300), 150)
    ]
    for row in train:
        noise_std = 4 if rng.random() < 0.05 else 0.3
        target = round(rng.gauss(_noiseless_target(row), noise_std), 2)
        row["target"] = (
            rng.choice(NULL_AND_NON_FINITE) if rng.random() < 0.05 else target
        )

    unmatched_row = {**train[0], "row_id": 5_000}
    oof = [
        {"fold": rng.randrange(4), **_make_predictions(rng, row)}
        for row in [*train[5:], unmatched_row]
    ]
    weights = {
        "linear_1": -3.0,
        "knn_1": math.nan,
        "net_1": 0.0,
        "net_2": 1.5,
        "NET_3": 9.0,
    }
    candidates = [
        (1, "net_2", 2.0),
        (2, "kernel_5", 1.0),
        (3, "kernel_2", -4.0),
        (4, "net_2", 1.0),
        (4, "net_2", -1.0),
        (4, "linear_1", 0.5),
        (4, "knn_1", math.inf),
        (5, "net_2", 0.0),
        (6, "Net_2", 1.0),
        (7, "net_3", None),
    ]
    return {
        "train_rows": train,
        "test_rows": test,
        "submission_template": [{"row_id": row["row_id"], "y": 0.0} for row in test],
        "csv_lines": csv_lines(),
        "imported_oof": oof,
        "imported_test": [_make_predictions(rng, row) for row in test],
        "manual_weights": [
            {"model_name": name, "weight": weight} for name, weight in weights.items()
        ],
        "blend_candidates": [
            {"candidate_id": candidate_id, "model_name": name, "weight": weight}
            for candidate_id, name, weight in candidates
        ],
    }
