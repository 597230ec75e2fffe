SELECT
  options_code,
  model,
  change_id,
  effective_at,
  withdrawn,
  material_cost AS current_cost,
  lead(material_cost) OVER newest_first AS previous_cost,
  (
    current_cost > 0 AND previous_cost > 0
    AND greatest(current_cost, previous_cost) > 1.125 * least(current_cost, previous_cost)
  ) IS TRUE AS sharp_move
FROM effective_changes
WINDOW newest_first AS (PARTITION BY options_code, model ORDER BY effective_at DESC, change_id DESC)
QUALIFY row_number() OVER newest_first = 1
