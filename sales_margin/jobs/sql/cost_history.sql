WITH settings AS (
  SELECT options_code, model, effective_at AS valid_from, material_cost
  FROM effective_changes
  QUALIFY change_id = max(change_id) OVER (PARTITION BY options_code, model, effective_at)
  UNION ALL
  SELECT options_code, model, NULL, material_cost FROM first_cost_lookup
), moves AS (
  SELECT * FROM settings
  QUALIFY material_cost IS DISTINCT FROM
    lag(material_cost) OVER (PARTITION BY options_code, model ORDER BY valid_from NULLS FIRST)
)
SELECT
  options_code,
  model,
  valid_from,
  lead(valid_from) OVER (PARTITION BY options_code, model ORDER BY valid_from NULLS FIRST)
    AS valid_to,
  material_cost
FROM moves
QUALIFY material_cost IS NOT NULL
