"""DuckDB reference queries that independently verify the input jobs on the same tables."""

_LISTING_COLUMNS = """
       item_id, CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight, fat_label,
       CASE WHEN isfinite(visibility) THEN visibility END AS visibility, item_type,
       CASE WHEN isfinite(list_price) THEN list_price END AS list_price, outlet_id, opened_year,
       outlet_size, outlet_tier, outlet_type"""

LISTINGS = f"""
SELECT 'train' AS split, row_id, {_LISTING_COLUMNS},
       CASE WHEN isfinite(target) THEN target END AS target
FROM train_rows
UNION ALL
SELECT 'test', row_id, {_LISTING_COLUMNS}, NULL FROM test_rows
"""

WITH_LISTINGS = f"WITH listings AS ({LISTINGS})"

TAGGED_UNION = f"""
{WITH_LISTINGS}
SELECT split, row_id, row_number() OVER (ORDER BY split = 'test', row_id) - 1 AS position,
       * EXCLUDE (split, row_id)
FROM listings
"""

_NUMBER_COLUMNS = ("row_id", "item_weight", "visibility", "list_price", "opened_year")
_TEXT_COLUMNS = {
    "item_id": None,
    "item_type": None,
    "outlet_id": None,
    "fat_label": "'Low Fat', 'LF', 'low fat', 'Regular', 'reg'",
    "outlet_size": "'Small', 'Medium', 'High'",
    "outlet_tier": "'Tier 1', 'Tier 2', 'Tier 3'",
    "outlet_type": "'Grocery Store', 'Supermarket Type1', 'Supermarket Type2', 'Supermarket Type3'",
}


def _column_profile_sql(
    table: str, numeric_cols: tuple[str, ...], text_cols: dict[str, str | None]
) -> str:
    def count_if(condition: str | None) -> str:
        return f"count(*) FILTER ({condition})" if condition else "NULL::BIGINT"

    conditions = {
        **{
            c: (f"{c} IS NULL OR NOT isfinite({c}::DOUBLE)", f"{c} = 0", None)
            for c in numeric_cols
        },
        **{
            c: (f"{c} IS NULL", None, allowed and f"{c} NOT IN ({allowed})")
            for c, allowed in text_cols.items()
        },
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                   {len(conditions)} AS n_columns, {count_if(is_missing)} AS n_missing,
                   {count_if(is_zero)} AS n_zero, {count_if(is_unlisted)} AS n_unlisted
            FROM {table}"""
        for column, (is_missing, is_zero, is_unlisted) in conditions.items()
    )


INPUT_COLUMN_PROFILE = f"""
{_column_profile_sql("train_rows", (*_NUMBER_COLUMNS, "target"), _TEXT_COLUMNS)}
UNION ALL {_column_profile_sql("test_rows", _NUMBER_COLUMNS, _TEXT_COLUMNS)}
UNION ALL {_column_profile_sql("submission_template", ("row_id", "y"), {})}
"""


def _row_alignment_sql(left: str, right: str) -> str:
    return f"""
SELECT '{left}' AS left_table, '{right}' AS right_table,
       count(*) FILTER (sides = 3) AS n_matched, count(*) FILTER (sides = 1) AS n_left_only,
       count(*) FILTER (sides = 2) AS n_right_only,
       min(row_id) FILTER (sides < 3) AS first_mismatch, count(*) FILTER (sides < 3) = 0 AS aligned
FROM (SELECT row_id, sum(side) AS sides
      FROM (SELECT row_id, 1 AS side FROM {left} UNION ALL SELECT row_id, 2 FROM {right})
      GROUP BY row_id)"""


ROW_ALIGNMENT = f"""
{_row_alignment_sql("submission_template", "test_rows")}
UNION ALL {_row_alignment_sql("submission_template", "imported_test")}
UNION ALL {_row_alignment_sql("train_rows", "imported_oof")}
"""

WITH_VALIDATED_LINES = r"""
WITH lines AS (
  SELECT *, max(CASE WHEN line_no = 0 THEN
                  CASE line_text WHEN 'X1,X2,X3,X4,X5,X6,X7,X8,X9,X10,X11' THEN 'test'
                                 WHEN 'X1,X2,X3,X4,X5,X6,X7,X8,X9,X10,X11,Y' THEN 'train' END
                END) OVER (PARTITION BY file_name) AS split,
         regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS pieces
  FROM (SELECT DISTINCT file_name, line_no, line_text FROM csv_lines)
), unquoted AS (
  SELECT *, [CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces] AS u
  FROM lines
), fielded AS (
  SELECT *, [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN t END
             FOR t IN u] AS f
  FROM unquoted
), judged AS (
  SELECT *, CASE
      WHEN line_text = '' THEN 'empty'
      WHEN split IS NULL THEN 'header'
      WHEN line_no = 0 THEN 'valid_header'
      WHEN array_to_string(pieces, ',') IS DISTINCT FROM line_text THEN 'quoting'
      WHEN len(f) > CASE split WHEN 'train' THEN 12 ELSE 11 END THEN 'extra_fields'
      WHEN len([t FOR t IN [f[2], f[4], f[6], f[12]] IF t IS NOT NULL AND NOT (
                 regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND coalesce(isfinite(try_cast(t AS DOUBLE)), false))]) > 0
        OR (f[8] IS NOT NULL
            AND (NOT regexp_full_match(f[8], ' *[+-]?\d+ *') OR try_cast(f[8] AS INT) IS NULL))
        THEN 'number'
      ELSE 'record' END AS verdict
  FROM fielded
)"""

DELIVERED_RECORDS = f"""
{WITH_VALIDATED_LINES}
SELECT file_name, line_no,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS position, split,
       f[1] AS item_id, try_cast(f[2] AS DOUBLE) AS item_weight, f[3] AS fat_label,
       try_cast(f[4] AS DOUBLE) AS visibility, f[5] AS item_type,
       try_cast(f[6] AS DOUBLE) AS list_price, f[7] AS outlet_id,
       try_cast(f[8] AS INT) AS opened_year, f[9] AS outlet_size, f[10] AS outlet_tier,
       f[11] AS outlet_type, try_cast(f[12] AS DOUBLE) AS target
FROM judged WHERE verdict = 'record'
"""

QUARANTINED_LINES = f"""
{WITH_VALIDATED_LINES}
SELECT file_name, line_no, verdict AS reason, line_text
FROM judged WHERE verdict NOT IN ('record', 'empty', 'valid_header')
"""

INFERRED_COLUMN_TYPES = rf"""
{WITH_VALIDATED_LINES}, sound AS (
  SELECT * FROM fielded WHERE line_text != '' AND array_to_string(pieces, ',') = line_text
), header_fields AS (
  SELECT file_name, line_text AS header, len(u) AS width, unnest(u) AS column_name,
         generate_subscripts(u, 1) AS place
  FROM sound WHERE line_no = 0
), cells AS (
  SELECT h.file_name, place, column_name, line_no, f[place] AS t,
         CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS number,
         regexp_full_match(t, ' *[+-]?\d+ *') AND try_cast(t AS BIGINT) IS NOT NULL AS is_whole
  FROM header_fields h LEFT JOIN sound r
    ON r.file_name = h.file_name AND line_text != header AND len(f) <= width
)
SELECT file_name, (place - 1)::INT AS column_index, column_name,
       CASE WHEN count(t) > count(number) OR count(line_no) = 0 THEN 'string'
            WHEN bool_and(is_whole) THEN 'bigint' ELSE 'double' END AS inferred_type,
       count(line_no) AS n_records, count(line_no) - count(t) AS n_missing,
       count(t) - count(number) AS n_text,
       CASE WHEN inferred_type != 'string' THEN min(number) END AS min_value,
       CASE WHEN inferred_type != 'string' THEN max(number) END AS max_value
FROM cells GROUP BY file_name, place, column_name
"""
