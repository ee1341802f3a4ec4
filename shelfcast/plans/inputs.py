"""Jobs that load and validate the input data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.functions.sql import literal
from shelfcast.operators.frames import repartition_if_small
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.profiling import key_alignment, profile_columns, table_shape
from shelfcast.operators.splits import IS_TEST
from shelfcast.plans.preparation import read_listings
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.csv_lines import (
    LINE_KEY,
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    validate_deliveries,
)
from shelfcast.sources.csv_types import infer_types, parse_csv_fields, cast_records
from shelfcast.sources.tables import read_table, read_tables, table_path
from shelfcast.storage.folders import Folder

CSV_INPUTS = {
    "train": schema.LABELLED_LISTING_SCHEMA,
    "test": schema.LISTING_SCHEMA,
    "template": {"template_row_id": "bigint", "target": "double"},
}
KNOWN_LEVELS = {
    "fat_label": (*schema.FAT_LABEL_SPELLINGS, *schema.FAT_LABEL_SPELLINGS.values()),
    "outlet_size": schema.OUTLET_SIZES,
    "outlet_tier": schema.OUTLET_TIERS,
    "outlet_type": schema.OUTLET_TYPES,
}
INPUT_TABLES = ("train_rows", "test_rows", "submission_template")
ALIGNED_TABLES = (
    ("submission_template", "test_rows"),
    ("submission_template", "imported_test"),
    ("train_rows", "imported_oof"),
)


def read_csv_inputs(
    spark: SparkSession, paths: Mapping[str, str], *, line_breaks: bool | None = None
) -> dict[str, DataFrame]:
    """Read the 'train', 'test' and 'template' CSV inputs, adding each record's `position`."""
    headers = {**schema.CSV_HEADERS, "template_row_id": "row_id"}
    read_tasks = [
        partial(read_csv, spark, paths[name], columns, headers, line_breaks=line_breaks)
        for name, columns in CSV_INPUTS.items()
    ]
    return dict(zip(CSV_INPUTS, run_concurrently(spark, read_tasks), strict=True))


def load_csv_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    out_dir: str | None = None,
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Union the three CSV inputs, tagged by `input_name`, and report the shape of each."""
    inputs = read_csv_inputs(spark, paths, line_breaks=line_breaks)
    shape_tasks = [
        partial(table_shape, records.drop("position")) for records in inputs.values()
    ]
    shapes = dict(zip(inputs, run_concurrently(spark, shape_tasks), strict=True))
    Folder.for_job(spark, out_dir, "load_csv_inputs").report("input_shapes", shapes)
    combined = _union_with_source_label(inputs, "input_name")
    return combined.select(
        "input_name", "position", "template_row_id", *schema.LABELLED_LISTING_SCHEMA
    )


def import_csv_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    data_dir: str,
    *,
    line_breaks: bool | None = None,
) -> None:
    """Write the three CSV inputs as Parquet tables in a new data directory.

    A listing's position in its input becomes its `row_id`. Existing tables are never overwritten.
    """
    inputs = read_csv_inputs(spark, paths, line_breaks=line_breaks)
    tables = {
        "train_rows": inputs["train"].withColumnRenamed("position", "row_id"),
        "test_rows": inputs["test"].withColumnRenamed("position", "row_id"),
        "submission_template": inputs["template"].selectExpr(
            "template_row_id AS row_id", "target AS y"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(data_dir, name))


def ingest_csv_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the valid delivered CSV lines into typed records, numbered within each file.

    Redelivered lines are deduplicated. The `records` and `quarantine` tables are rebuilt from all
    lines delivered so far, so the job is idempotent.
    """
    out = Folder.for_job(spark, out_dir, "ingest_csv_deliveries")
    lines = read_table(spark, data_dir, "csv_lines")
    validated = validate_deliveries(lines, ["split", *schema.LABELLED_LISTING_SCHEMA])

    def write_records() -> DataFrame:
        valid_records = validated.filter("is_record").selectExpr(*RECORD_COLUMNS)
        numbered = number_rows(valid_records, ["line_no"], ["file_name"])
        columns = [*LINE_KEY, "position", "split", *schema.LABELLED_LISTING_SCHEMA]
        return (out / "records").write(numbered.selectExpr(*columns))

    records, _ = run_concurrently(
        spark, [write_records, partial(_write_quarantine, validated, out)]
    )
    return records


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invalid CSV lines and their rejection reasons to the `quarantine` table."""
    out = Folder.for_job(spark, out_dir, "quarantine_csv_lines")
    return _write_quarantine(
        validate_deliveries(read_table(spark, data_dir, "csv_lines")), out
    )


def infer_csv_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each delivered file's schema, with names from its header and types from all records.

    Writes the parsed `fields` and inferred `types` so that `read_with_inferred_schema` can load
    any file as a typed table.
    """
    out = Folder.for_job(spark, out_dir, "infer_csv_types")
    lines = repartition_if_small(
        read_table(spark, data_dir, "csv_lines"), *LINE_KEY
    ).distinct()
    fields = (out / "fields").write(
        parse_csv_fields(lines).sortWithinPartitions(*LINE_KEY)
    )
    return (out / "types").write(infer_types(fields))


def read_with_inferred_schema(out: Folder, file_name: str) -> DataFrame:
    """Read one delivered file's records using the types that `infer_csv_types` wrote to `out`."""
    return cast_records((out / "fields").read(), (out / "types").read(), file_name)


def profile_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each input column that are missing, zero or not in `KNOWN_LEVELS`."""
    tables = zip(INPUT_TABLES, read_tables(spark, data_dir, *INPUT_TABLES), strict=True)
    profiles = {name: profile_columns(table, KNOWN_LEVELS) for name, table in tables}
    return _union_with_source_label(profiles, "table_name")


def check_row_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair of tables in `ALIGNED_TABLES` contains the same `row_id` values."""
    names = {name for pair in ALIGNED_TABLES for name in pair}
    tables = dict(zip(names, read_tables(spark, data_dir, *names), strict=True))
    alignment_reports = [
        key_alignment(tables[left], tables[right]).selectExpr(
            f"{literal(left)} AS left_table", f"{literal(right)} AS right_table", "*"
        )
        for left, right in ALIGNED_TABLES
    ]
    return reduce(DataFrame.union, alignment_reports)


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test rows and number them from 0 in file order, train first."""
    listings = read_listings(spark, data_dir).selectExpr("*", f"{IS_TEST} AS is_test")
    numbered = number_rows(listings, ["is_test", "row_id"])
    return numbered.selectExpr(
        *schema.ROW_KEY, "position", *schema.LABELLED_LISTING_SCHEMA
    )


def _write_quarantine(judged: DataFrame, out: Folder) -> DataFrame:
    invalid_lines = judged.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)
    return (out / "quarantine").write(invalid_lines)


def _union_with_source_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    tagged = [
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
