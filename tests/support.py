"""Helpers for comparing Spark results with plain Python, NumPy and DuckDB."""

import hashlib
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from shelfcast.operators.frames import create_small_df
from shelfcast.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def table(spark, columns, rows):
    """Create a DataFrame from tuples and a schema string such as "key string, value double"."""
    return create_small_df(
        spark, rows, dict(column.split() for column in columns.split(", "))
    )


def table_with_row_ids(spark, columns, rows):
    """Create a DataFrame like `table`, prepending a sequential `row_id` column."""
    return table(
        spark,
        f"row_id bigint, {columns}",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def column(rows, name, order="row_id"):
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row[order])]


def make_arrow_table(name, records):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    """Write each list of records as a named Parquet input table and return the directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{path}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows (in any order), comparing doubles within `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ between {actual_row} and {expected_row}"


def _type_name(arrow_type):
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_rows(rows):
    sort_columns = [
        field.name for field in rows.schema if "double" not in _type_name(field.type)
    ]
    return sorted(
        rows.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected


def expected_fold(row_id, n_folds, seed=42):
    return int(hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16) % n_folds


def snapshot_file_mtimes(directory):
    """Map every file under `directory` to its modification time, for change detection."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_submission(out, model):
    """Return the (row_id, Y) pairs of the model's current submission, in file and line order."""
    pairs = []
    run_dir = (out / "submissions").current().removeprefix("file:")
    for path in sorted(Path(run_dir, model).glob("part-*.csv")):
        header, *lines = path.read_text().splitlines()
        assert header == "row_id,Y"
        pairs += [
            (int(row_id), float(y)) for row_id, y in (line.split(",") for line in lines)
        ]
    return pairs


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
