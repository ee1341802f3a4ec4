"""DuckDB reference SQL for independently validating the feature tables and the model matrix."""

from shelfcast.plans import encoding_sql, features_sql
from shelfcast.plans.cleaning_sql import CLEANED_ROWS

_FEATURE_QUERIES = (
    features_sql.SELECT_CODES,
    features_sql.SELECT_PRICE_INTERACTIONS,
    features_sql.SELECT_PRICE_TRANSFORMS,
    features_sql.SELECT_MEAN_DEVIATIONS,
    features_sql.SELECT_MEAN_RATIOS,
    features_sql.SELECT_FREQUENCIES,
    features_sql.SELECT_PRICE_SPREAD,
    features_sql.SELECT_PRICE_RANKS,
    features_sql.SELECT_PRICE_DECILES,
    features_sql.SELECT_ITEM_PRICE_STATISTICS,
    encoding_sql.SELECT_TARGET_ENCODINGS,
    f"SELECT * EXCLUDE (cat_x_outlet) FROM ({encoding_sql.SELECT_CROSS_ENCODING})",
    encoding_sql.SELECT_LABEL_STATISTICS,
    features_sql.SELECT_FLAGS,
)

_WITH_FEATURES = f"""
WITH listings AS MATERIALIZED ({CLEANED_ROWS}), features AS (
  SELECT * EXCLUDE (item_cat, cat_x_outlet)
  FROM (SELECT split, row_id, target, item_weight, visibility, list_price FROM listings)
  {" ".join(f"JOIN ({query}) USING (split, row_id)" for query in _FEATURE_QUERIES)}
)"""

FEATURE_TABLES = (
    f"{_WITH_FEATURES} SELECT * EXCLUDE (flag_indexes, n_flags) FROM features"
)

MODEL_MATRIX = f"""
{_WITH_FEATURES}, with_means AS (
  SELECT * REPLACE (coalesce(outlet_y_mean, avg(target) OVER ()) AS outlet_y_mean,
                    coalesce(outlet_y_median, avg(target) OVER ()) AS outlet_y_median,
                    coalesce(type_y_mean, avg(target) OVER ()) AS type_y_mean,
                    coalesce(item_y_mean, avg(target) OVER ()) AS item_y_mean)
  FROM features
), listed AS (
  SELECT split, row_id, target, flag_indexes, n_flags,
         list_value(*COLUMNS(* EXCLUDE (split, row_id, target, flags, flag_indexes, n_flags)))
           AS numbers
  FROM with_means
)
SELECT split, row_id, target,
       [coalesce(number, 0) FOR number IN numbers]
         || [list_contains(flag_indexes, flag)::DOUBLE FOR flag IN range(n_flags)] AS features
FROM listed
"""
