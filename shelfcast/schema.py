"""Table schemas and categorical values for the listing dataset."""

from __future__ import annotations

from collections.abc import Mapping

TRAIN, TEST = "train", "test"
ROW_KEY = ("split", "row_id")

LISTING_SCHEMA = {
    "item_id": "string",
    "item_weight": "double",
    "fat_label": "string",
    "visibility": "double",
    "item_type": "string",
    "list_price": "double",
    "outlet_id": "string",
    "opened_year": "int",
    "outlet_size": "string",
    "outlet_tier": "string",
    "outlet_type": "string",
}
LABELLED_LISTING_SCHEMA = {**LISTING_SCHEMA, "target": "double"}

# In CSV files, the listing columns are named X1 to X11 and the target is named Y.
CSV_HEADERS = {
    **{name: f"X{index}" for index, name in enumerate(LISTING_SCHEMA, 1)},
    "target": "Y",
}
# Strings treated as null in a CSV field.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Variant spellings of the fat label, and the ordered levels of the outlet attributes.
FAT_LABEL_SPELLINGS = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
OUTLET_SIZES = ("Small", "Medium", "High")
OUTLET_TIERS = ("Tier 1", "Tier 2", "Tier 3")
OUTLET_TYPES = (
    "Grocery Store",
    "Supermarket Type1",
    "Supermarket Type2",
    "Supermarket Type3",
)
GROCERY_TYPE = "Grocery Store"
DEFAULT_OUTLET_SIZE = "Small"
AGE_AS_OF_YEAR = 2026

# Externally trained models whose predictions are imported. The prefix before "_" is the family.
IMPORTED_MODELS = (
    "linear_1",
    "knn_1",
    "spline_1",
    "spline_2",
    "net_1",
    "net_2",
    "net_3",
    "kernel_1",
    "kernel_2",
    "kernel_3",
    "kernel_4",
    "kernel_5",
)

TABLE_SCHEMAS = {
    "train_rows": {"row_id": "bigint", **LABELLED_LISTING_SCHEMA},
    "test_rows": {"row_id": "bigint", **LISTING_SCHEMA},
    "submission_template": {"row_id": "bigint", "y": "double"},
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "imported_oof": {
        "row_id": "bigint",
        "fold": "int",
        **dict.fromkeys(IMPORTED_MODELS, "double"),
    },
    "imported_test": {"row_id": "bigint", **dict.fromkeys(IMPORTED_MODELS, "double")},
    "manual_weights": {"model_name": "string", "weight": "double"},
    "blend_candidates": {
        "candidate_id": "bigint",
        "model_name": "string",
        "weight": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
