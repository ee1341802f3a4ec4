"""DuckDB reference queries that independently verify the cleaning jobs on the same tables."""

from shelfcast.plans.inputs_sql import WITH_LISTINGS

RECODED_FAT_LABEL = """
CASE WHEN fat_label IN ('LF', 'low fat') THEN 'Low Fat' WHEN fat_label = 'reg' THEN 'Regular'
     ELSE fat_label END"""


def build_imputation_cte(fit_condition: str = "true") -> str:
    """Build a WITH clause ending in `filled`, with statistics from rows matching `fit_condition`."""
    return f"""
{WITH_LISTINGS}, by_item AS (
  SELECT *, coalesce(item_weight, median(item_weight)
              FILTER ({fit_condition} AND item_id IS NOT NULL) OVER (PARTITION BY item_id)) AS weight_1
  FROM listings
), by_type AS (
  SELECT *, coalesce(weight_1, median(weight_1) FILTER ({fit_condition} AND item_type IS NOT NULL)
              OVER (PARTITION BY item_type)) AS weight_2
  FROM by_item
), filled AS (
  SELECT *, coalesce(weight_2, median(weight_2) FILTER ({fit_condition}) OVER ()) AS weight_3,
         CASE WHEN visibility = 0
              THEN avg(visibility) FILTER ({fit_condition} AND item_type IS NOT NULL)
                   OVER (PARTITION BY item_type)
              ELSE visibility END AS known_visibility,
         (min((split = 'test', row_id, outlet_size))
            FILTER ({fit_condition} AND outlet_size IS NOT NULL AND outlet_id IS NOT NULL)
            OVER (PARTITION BY outlet_id))[3] AS first_size
  FROM by_type
)"""


CLEANED_ROWS = f"""
{build_imputation_cte()}
SELECT split, row_id, item_id, weight_3 AS item_weight, {RECODED_FAT_LABEL} AS fat_label,
       known_visibility AS visibility, item_type, list_price, outlet_id, opened_year,
       coalesce(outlet_size, first_size, 'Small') AS outlet_size, outlet_tier, outlet_type, target
FROM filled
"""

NORMALIZED_FAT_LABELS = f"""
{WITH_LISTINGS}
SELECT split, row_id, fat_label AS raw_label, {RECODED_FAT_LABEL} AS fat_label FROM listings
"""

IMPUTED_WEIGHTS = f"""
{build_imputation_cte()}
SELECT split, row_id, weight_3 AS item_weight,
       CASE WHEN filled.item_weight IS NOT NULL THEN 'given' WHEN weight_1 IS NOT NULL THEN 'item'
            WHEN weight_2 IS NOT NULL THEN 'type' WHEN weight_3 IS NOT NULL THEN 'overall'
       END AS filled_from
FROM filled
"""

IMPUTED_VISIBILITIES = f"""
{build_imputation_cte()}
SELECT split, row_id, known_visibility AS visibility,
       coalesce(filled.visibility = 0, false) AS was_zero
FROM filled
"""

FIRST_KNOWN_OUTLET_SIZES = f"""
{WITH_LISTINGS}
SELECT outlet_id, outlet_size, split, row_id
FROM listings WHERE outlet_id IS NOT NULL AND outlet_size IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY split = 'test', row_id) = 1
"""

IMPUTED_OUTLET_SIZES = f"""
{build_imputation_cte()}
SELECT split, row_id, coalesce(filled.outlet_size, first_size, 'Small') AS outlet_size,
       CASE WHEN filled.outlet_size IS NOT NULL THEN 'given'
            WHEN first_size IS NOT NULL THEN 'outlet' ELSE 'default' END AS filled_from
FROM filled
"""
