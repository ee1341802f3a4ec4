"""DuckDB reference queries that independently verify the feature jobs on the same tables.

Each `SELECT_...` reads a relation called `listings`, which may hold raw or cleaned rows.
"""

from shelfcast.plans.inputs_sql import WITH_LISTINGS


def per(aggregate: str, *keys: str) -> str:
    """Build a window aggregate partitioned by `keys` that is NULL when any key is NULL."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"CASE WHEN {keys_not_null} THEN {aggregate} OVER (PARTITION BY {', '.join(keys)}) END"


SELECT_CODES = """
SELECT split, row_id, 2026 - opened_year AS outlet_age,
       list_position(['Small', 'Medium', 'High'], outlet_size) - 1 AS size_ord,
       list_position(['Tier 1', 'Tier 2', 'Tier 3'], outlet_tier) - 1 AS tier_ord,
       list_position(['Grocery Store', 'Supermarket Type1', 'Supermarket Type2',
                      'Supermarket Type3'], outlet_type) - 1 AS type_ord,
       CASE WHEN outlet_type = 'Grocery Store' THEN 1 ELSE 0 END AS is_grocery,
       substring(item_id, 1, 2) AS item_cat,
       coalesce(item_cat, 'nan') || '_' || coalesce(outlet_type, 'nan') AS cat_x_outlet
FROM listings"""

SELECT_PRICE_INTERACTIONS = f"""
SELECT split, row_id, list_price * type_ord AS price_x_type,
       list_price * is_grocery AS price_x_grocery, list_price * outlet_age AS price_x_age,
       list_price * tier_ord AS price_x_tier, list_price * size_ord AS price_x_size,
       list_price * item_weight AS price_x_weight
FROM listings JOIN ({SELECT_CODES}) USING (split, row_id)"""

SELECT_PRICE_TRANSFORMS = """
SELECT split, row_id, list_price * list_price AS price_squared,
       CASE WHEN list_price > -1 THEN ln(1 + list_price) END AS price_log,
       CASE WHEN list_price >= 0 THEN sqrt(list_price) END AS price_sqrt,
       list_price / nullif(item_weight + 0.001, 0) AS price_per_weight
FROM listings"""

SELECT_MEAN_DEVIATIONS = f"""
SELECT split, row_id, list_price - {per("avg(list_price)", "outlet_id")} AS price_dev_outlet,
       visibility - {per("avg(visibility)", "outlet_id")} AS vis_dev_outlet,
       list_price - {per("avg(list_price)", "item_id")} AS price_dev_item,
       list_price - {per("avg(list_price)", "item_type", "outlet_id")} AS price_dev_type_outlet
FROM listings"""

SELECT_MEAN_RATIOS = f"""
SELECT split, row_id,
       visibility / nullif({per("avg(visibility)", "item_type")} + 0.001, 0) AS vis_ratio_type,
       list_price / nullif({per("avg(list_price)", "outlet_id")} + 0.001, 0) AS price_ratio_outlet
FROM listings"""

SELECT_FREQUENCIES = f"""
SELECT split, row_id, {per("count(item_id)", "outlet_id")} AS outlet_item_count,
       {per("count(list_price)", "item_id", "outlet_id")} AS item_outlet_freq
FROM listings"""

SELECT_PRICE_SPREAD = f"""
SELECT split, row_id,
       coalesce({per("stddev_samp(list_price)", "outlet_id")}, 0)
         / nullif({per("avg(list_price)", "outlet_id")} + 0.001, 0) AS outlet_price_diversity
FROM listings"""

SELECT_PRICE_RANKS = f"""
SELECT split, row_id,
       (rank() OVER (PARTITION BY outlet_id ORDER BY list_price NULLS LAST)
          + ({per("count(*)", "outlet_id", "list_price")} - 1) / 2)
         / {per("count(list_price)", "outlet_id")} AS price_pct_in_outlet
FROM listings"""

SELECT_PRICE_DECILES = """
SELECT split, row_id,
       CASE WHEN list_price IS NOT NULL AND len(edges) > 1
            THEN len([edge FOR edge IN edges[2:] IF edge < list_price])::INT END AS price_bin
FROM listings, (
  SELECT list_sort(list_distinct([
           p[(k * (n - 1)) // 10 + 1]
             + (p[(k * (n - 1) + 9) // 10 + 1] - p[(k * (n - 1)) // 10 + 1])
               * ((k * (n - 1)) % 10 / 10)
           FOR k IN range(11)])) AS edges
  FROM (SELECT list(list_price ORDER BY list_price) AS p, count(*) AS n
        FROM listings WHERE list_price IS NOT NULL))"""

SELECT_ITEM_PRICE_STATISTICS = f"""
SELECT split, row_id, {per("avg(list_price)", "item_id")} AS item_price_mean,
       {per("stddev_samp(list_price)", "item_id")} AS item_price_std,
       {per("min(list_price)", "item_id")} AS item_price_min,
       {per("max(list_price)", "item_id")} AS item_price_max
FROM listings"""

_UNPIVOTED_CATEGORIES = f"""
SELECT split, row_id, unnest(range(6)) AS column_no,
       unnest(['fat_label', 'item_type', 'outlet_id', 'outlet_type', 'item_cat', 'cat_x_outlet'])
         AS column_name,
       unnest([fat_label, item_type, outlet_id, outlet_type, item_cat, cat_x_outlet]) AS level
FROM listings JOIN ({SELECT_CODES}) USING (split, row_id)"""


def _category_levels_sql(fit_condition: str) -> str:
    return f"""
SELECT *, CASE WHEN level_index > 0
               THEN (count(*) FILTER (level_index > 0) OVER (ORDER BY column_no, level) - 1)::INT
          END AS flag_no
FROM (SELECT column_no, column_name, level,
             (row_number() OVER (PARTITION BY column_no ORDER BY level) - 1)::INT AS level_index,
             count(*) FILTER (split = 'train') AS n_train,
             count(*) FILTER (split = 'test') AS n_test
      FROM ({_UNPIVOTED_CATEGORIES}) WHERE level IS NOT NULL AND {fit_condition}
      GROUP BY column_no, column_name, level)"""


SELECT_FLAGS = f"""
SELECT split, row_id,
       coalesce(list(column_name || '_' || level ORDER BY flag_no) FILTER (flag_no IS NOT NULL), [])
         AS flags,
       coalesce(list(flag_no ORDER BY flag_no) FILTER (flag_no IS NOT NULL), []) AS flag_indexes,
       (SELECT count(flag_no)::INT FROM ({_category_levels_sql("true")})) AS n_flags
FROM ({_UNPIVOTED_CATEGORIES}) LEFT JOIN ({_category_levels_sql("true")}) USING (column_name, level)
GROUP BY split, row_id"""

OUTLET_AND_ITEM_CODES = WITH_LISTINGS + SELECT_CODES
PRICE_INTERACTIONS = WITH_LISTINGS + SELECT_PRICE_INTERACTIONS
PRICE_TRANSFORMS = WITH_LISTINGS + SELECT_PRICE_TRANSFORMS
GROUP_MEAN_DEVIATIONS = WITH_LISTINGS + SELECT_MEAN_DEVIATIONS
GROUP_MEAN_RATIOS = WITH_LISTINGS + SELECT_MEAN_RATIOS
GROUP_FREQUENCIES = WITH_LISTINGS + SELECT_FREQUENCIES
OUTLET_PRICE_SPREAD = WITH_LISTINGS + SELECT_PRICE_SPREAD
PRICE_RANKS_IN_OUTLET = WITH_LISTINGS + SELECT_PRICE_RANKS
PRICE_DECILES = WITH_LISTINGS + SELECT_PRICE_DECILES
ITEM_PRICE_STATISTICS = WITH_LISTINGS + SELECT_ITEM_PRICE_STATISTICS
ONE_HOT_FLAGS = WITH_LISTINGS + SELECT_FLAGS

CATEGORY_LEVELS = f"""
{WITH_LISTINGS}
SELECT column_name, level, level_index, n_train, n_test FROM ({_category_levels_sql("true")})
"""

ALIGNED_TEST_FLAGS = f"""
{WITH_LISTINGS}, levels AS ({_category_levels_sql("split = 'train'")})
SELECT row_id, [list_contains(own, flag)::INT FOR flag IN range(n_flags)] AS flag_values, n_unseen
FROM (SELECT row_id, list(coalesce(flag_no, -1)) AS own,
             (count(level) - count(level_index))::INT AS n_unseen
      FROM ({_UNPIVOTED_CATEGORIES}) LEFT JOIN levels USING (column_name, level)
      WHERE split = 'test' GROUP BY row_id),
     (SELECT count(flag_no) AS n_flags FROM levels)
"""
