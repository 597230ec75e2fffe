SELECT
  c.*,
  median_cost,
  CASE WHEN c.material_cost > median_cost THEN 'high' ELSE 'low' END AS direction,
  count(s.sales_price) AS sale_count,
  count(s.sales_price) * (c.material_cost - median_cost) AS profit_correction
FROM first_cost_lookup c
JOIN (
  SELECT options_code, median(material_cost) AS median_cost
  FROM first_cost_lookup
  WHERE material_cost > 0
  GROUP BY options_code
  HAVING count(*) >= 3
) usual ON usual.options_code = c.options_code
LEFT JOIN paid_sales s ON s.options_code = c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
WHERE c.material_cost > 5 * median_cost OR 5 * c.material_cost < median_cost
GROUP BY c.options_code, c.model, c.material_cost, c.row_no, median_cost
