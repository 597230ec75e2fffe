SELECT options_code, model, row_no, material_cost, EXISTS (
  SELECT 1 FROM coded_sales s WHERE s.options_code IS NOT DISTINCT FROM c.options_code
) AS option_sold
FROM first_cost_lookup c
WHERE NOT EXISTS (
  SELECT 1 FROM coded_sales s
  WHERE s.options_code IS NOT DISTINCT FROM c.options_code
    AND s.model_code IS NOT DISTINCT FROM c.model
)
