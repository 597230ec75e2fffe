SELECT options_code, model, current_cost AS material_cost, change_id
FROM stream_latest_costs
WHERE NOT withdrawn
UNION ALL
SELECT options_code, model, material_cost, NULL
FROM first_cost_lookup f
ANTI JOIN stream_latest_costs c ON f.options_code IS NOT DISTINCT FROM c.options_code
  AND f.model IS NOT DISTINCT FROM c.model
