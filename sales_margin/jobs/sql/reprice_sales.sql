SELECT
  s.* EXCLUDE (production_cost, profit),
  production_cost AS old_cost,
  coalesce(current_cost, 0.45 * sales_price) AS new_cost,
  sales_price - new_cost AS new_profit
FROM transform_job s
JOIN stream_latest_costs c ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
WHERE abs(new_cost - old_cost) > 0.00001
