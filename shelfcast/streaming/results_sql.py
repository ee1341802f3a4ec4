"""DuckDB reference queries for independently verifying the streaming jobs' final results."""

from shelfcast.plans.cleaning_sql import RECODED_FAT_LABEL, build_imputation_cte
from shelfcast.plans.encoding_sql import ERROR_METRICS, TEST_ROW_ENCODINGS
from shelfcast.plans.ensembles_sql import SCORED_PREDICTIONS
from shelfcast.plans.inputs_sql import WITH_VALIDATED_LINES

DELIVERY_LEDGER = f"""
{WITH_VALIDATED_LINES}
SELECT file_name, split, count(*) AS n_lines, count(*) FILTER (verdict = 'record') AS n_loaded,
       count(*) FILTER (verdict NOT IN ('record', 'empty', 'valid_header')) AS n_bad,
       count(*) FILTER (verdict = 'empty') AS n_empty, n_sent - count(*) AS n_resent
FROM judged JOIN (SELECT file_name, count(*) AS n_sent FROM csv_lines GROUP BY file_name)
  USING (file_name)
GROUP BY file_name, split, n_sent
"""

LEVEL_ENCODINGS = """
SELECT key_column, level, count(*) AS n_rows, avg(target) AS target_mean,
       stddev_samp(target) AS target_std,
       (sum(target) + 20 * max(prior)) / (count(*) + 20) AS encoded
FROM (SELECT unnest(['outlet_id', 'item_type', 'item_id']) AS key_column,
             unnest([outlet_id, item_type, item_id]) AS level, target, avg(target) OVER () AS prior
      FROM train_rows WHERE isfinite(target))
WHERE level IS NOT NULL GROUP BY key_column, level
"""

PREPARED_TEST_ROWS = f"""
{build_imputation_cte("split = 'train'")}
SELECT row_id, {RECODED_FAT_LABEL} AS fat_label, weight_3 AS item_weight,
       known_visibility AS visibility, coalesce(outlet_size, first_size, 'Small') AS outlet_size,
       outlet_id_te, item_type_te
FROM filled JOIN ({TEST_ROW_ENCODINGS}) USING (row_id) WHERE split = 'test'
"""

RUNNING_MODEL_SCORES = f"""
WITH scored AS ({SCORED_PREDICTIONS}), folds AS (
  SELECT model_name, count(*)::INT AS n_folds, avg(mae) AS fold_mean_mae
  FROM (SELECT model_name, {ERROR_METRICS} FROM scored GROUP BY model_name, fold)
  GROUP BY model_name
)
SELECT model_name, count(*) AS n_rows, n_folds, {ERROR_METRICS}, fold_mean_mae
FROM scored JOIN folds USING (model_name) GROUP BY model_name, n_folds, fold_mean_mae
"""
