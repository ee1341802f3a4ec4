"""DuckDB reference queries that independently verify the ensemble jobs that need no fitting."""

from shelfcast.plans.encoding_sql import ERROR_METRICS
from shelfcast.plans.inputs_sql import WITH_LISTINGS
from shelfcast.schema import IMPORTED_MODELS

_IS_COMPLETE = " AND ".join(f"isfinite({model})" for model in IMPORTED_MODELS)
_PER_MODEL = f"""
unnest({list(IMPORTED_MODELS)}) AS model_name, unnest(range({len(IMPORTED_MODELS)})) AS model_order,
unnest([{", ".join(IMPORTED_MODELS)}]) AS prediction"""

SCORED_PREDICTIONS = f"""
SELECT row_id, fold, outlet_id, target, {_PER_MODEL}
FROM imported_oof JOIN train_rows USING (row_id) WHERE isfinite(target) AND {_IS_COMPLETE}
"""

MODEL_SCORES_BY_OUTLET = f"""
SELECT model_name, outlet_id, count(*) AS n_rows, {ERROR_METRICS}
FROM ({SCORED_PREDICTIONS}) WHERE outlet_id IS NOT NULL GROUP BY model_name, outlet_id
"""

BEST_IN_FAMILY = f"""
SELECT family, (count(*) OVER (PARTITION BY family))::INT AS n_models, model_name, mae
FROM (SELECT split_part(model_name, '_', 1) AS family, model_name, model_order, {ERROR_METRICS}
      FROM ({SCORED_PREDICTIONS}) GROUP BY model_name, model_order)
QUALIFY row_number() OVER (PARTITION BY family ORDER BY round(mae, 9), model_order) = 1
"""

WEIGHTED_BLEND = f"""
SELECT split, row_id,
       CASE WHEN bool_and(coalesce(isfinite(prediction), false))
            THEN sum(prediction * share) / nullif(sum(share), 0) END AS prediction
FROM (SELECT 'train' AS split, row_id, {_PER_MODEL} FROM imported_oof
      UNION ALL SELECT 'test', row_id, {_PER_MODEL} FROM imported_test)
LEFT JOIN (SELECT model_name, abs(weight) AS share FROM manual_weights WHERE isfinite(weight))
  USING (model_name)
GROUP BY split, row_id
"""

BLEND_CANDIDATE_SCORES = f"""
WITH shares AS (
  SELECT candidate_id, model_name, sum(abs(weight)) AS share FROM blend_candidates
  WHERE isfinite(weight) AND weight <> 0 AND model_name IN {IMPORTED_MODELS}
  GROUP BY candidate_id, model_name
), errors AS (
  SELECT candidate_id, abs(target - sum(prediction * share) / sum(share)) AS error
  FROM ({SCORED_PREDICTIONS}) JOIN shares USING (model_name) GROUP BY candidate_id, row_id, target
), scores AS (
  SELECT candidate_id,
         (SELECT count(*)::INT FROM shares s WHERE s.candidate_id = c.candidate_id) AS n_models,
         (SELECT avg(error) FROM errors e WHERE e.candidate_id = c.candidate_id) AS mae
  FROM (SELECT DISTINCT candidate_id FROM blend_candidates) c
)
SELECT *, CASE WHEN mae IS NOT NULL
               THEN (row_number() OVER (ORDER BY round(mae, 9) NULLS LAST, candidate_id))::INT
          END AS place
FROM scores
"""

FILLED_SUBMISSIONS = f"""
WITH filled AS (
  SELECT model_name, row_id, CASE WHEN isfinite(prediction) THEN prediction END AS y
  FROM (SELECT row_id, {_PER_MODEL} FROM submission_template LEFT JOIN imported_test USING (row_id))
  WHERE model_name IN ('linear_1', 'spline_1', 'net_1', 'kernel_1')
)
SELECT *, bool_and(y IS NOT NULL) OVER (PARTITION BY model_name)
          AND NOT EXISTS (FROM imported_test ANTI JOIN submission_template USING (row_id))
          AS written
FROM filled
"""

PSEUDO_LABEL_UNION = f"""
{WITH_LISTINGS}
SELECT * FROM listings WHERE target IS NOT NULL
UNION ALL
SELECT listings.* REPLACE (prediction AS target)
FROM listings JOIN ({WEIGHTED_BLEND}) USING (split, row_id)
WHERE split = 'test' AND prediction IS NOT NULL
"""
