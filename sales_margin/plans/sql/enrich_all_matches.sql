SELECT
  s.*,
  coalesce(c.material_cost, 0.45 * sales_price) AS production_cost,
  sales_price - production_cost AS profit
FROM coded_sales s
LEFT JOIN select_columns c ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
WHERE sales_price > 0
