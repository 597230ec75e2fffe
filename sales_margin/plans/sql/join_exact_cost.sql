SELECT s.*, c.material_cost
FROM coded_sales s
LEFT JOIN first_cost_lookup c ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
