"""DuckDB reference queries that independently verify the diagnostic jobs on the same tables."""

from shelfcast.plans.ensembles_sql import SCORED_PREDICTIONS, WEIGHTED_BLEND
from shelfcast.plans.matrix_sql import FEATURE_TABLES

_LABELLED_ROWS = "(SELECT * FROM train_rows WHERE isfinite(target))"


def _outlier_flags_sql(group_key: str) -> str:
    return f"""
(SELECT *, {group_key} AS box, quantile_cont(target, 0.25) OVER w AS q1,
        quantile_cont(target, 0.5) OVER w AS q2, quantile_cont(target, 0.75) OVER w AS q3,
        CASE WHEN target < q1 - 1.5 * (q3 - q1) THEN 'low'
             WHEN target > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
 FROM {_LABELLED_ROWS} WHERE {group_key} IS NOT NULL WINDOW w AS (PARTITION BY {group_key}))"""


def _box_plot_stats_sql(group_key: str) -> str:
    return f"""
(SELECT box, count(*) AS n_rows, q1, q2 AS median, q3,
        least(min(target) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_low,
        greatest(max(target) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_high,
        count(side) AS n_outliers
 FROM {_outlier_flags_sql(group_key)} GROUP BY box, q1, q2, q3)"""


TARGET_BOX = f"SELECT * EXCLUDE (box) FROM {_box_plot_stats_sql('true')}"

TARGET_BOX_BY_OUTLET_TYPE = f"""
SELECT box AS outlet_type, (row_number() OVER (ORDER BY box))::INT AS place, * EXCLUDE (box)
FROM {_box_plot_stats_sql("outlet_type")}
"""

TARGET_OUTLIERS = f"""
SELECT row_id, overall.outlet_type, overall.target, overall.side AS overall_side,
       by_type.side AS type_side
FROM {_outlier_flags_sql("true")} overall LEFT JOIN {_outlier_flags_sql("outlet_type")} by_type USING (row_id)
WHERE coalesce(overall.side, by_type.side) IS NOT NULL
"""

TARGET_HISTOGRAM = f"""
WITH extent AS (
  SELECT CASE WHEN min(target) = max(target) THEN 0.5 ELSE 0 END AS margin,
         min(target) - margin AS lo, max(target) + margin AS hi,
         avg(target) AS target_mean, median(target) AS target_median
  FROM {_LABELLED_ROWS} HAVING count(*) > 0
), bins AS (
  SELECT bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 40) AS bin_low,
         CASE WHEN bin_no = 39 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 40) END AS bin_high,
         target_mean, target_median
  FROM (SELECT *, unnest(range(40)) AS bin_no FROM extent)
)
SELECT bin_no, bin_low, bin_high, count(target) AS n_rows, target_mean, target_median
FROM bins LEFT JOIN {_LABELLED_ROWS} ON target >= bin_low AND (target < bin_high OR bin_no = 39)
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
  SELECT * FROM (SELECT row_id, item_weight, visibility, list_price,
                        outlet_age::DOUBLE AS outlet_age, price_x_type, price_squared, price_log,
                        outlet_y_mean, item_y_mean, target
                 FROM ({FEATURE_TABLES}) WHERE split = 'train'
                 UNION ALL BY NAME SELECT NULL AS row_id)
  UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.number + b.number) AS n_rows,
       CASE WHEN isfinite(corr(a.number, b.number)) THEN corr(a.number, b.number) END AS correlation
FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY feature_a, feature_b
"""

PRICE_TARGET_POINTS = f"""
SELECT row_id, list_price, target,
       coalesce((target - min(target) OVER ())
                  / nullif(max(target) OVER () - min(target) OVER (), 0), 0) AS shade
FROM {_LABELLED_ROWS} WHERE isfinite(list_price)
"""

BLEND_RESIDUALS = f"""
SELECT row_id, target, prediction, target - prediction AS residual,
       min(target) OVER () AS target_min, max(target) OVER () AS target_max
FROM (SELECT DISTINCT row_id, target FROM ({SCORED_PREDICTIONS}))
JOIN ({WEIGHTED_BLEND}) USING (row_id) WHERE split = 'train'
"""
