SELECT
  options_code,
  model_code,
  material_cost,
  count(*) AS sale_count,
  count(*) FILTER (sales_price = 0) AS free_count,
  free_count * material_cost AS free_cost,
  count(*) FILTER (underpriced) AS underpriced_count,
  coalesce(sum(material_cost - sales_price) FILTER (underpriced), 0) AS underpriced_loss
FROM (SELECT *, sales_price > 0 AND sales_price < material_cost AS underpriced FROM join_exact_cost)
WHERE sales_price >= 0
GROUP BY options_code, model_code, material_cost
HAVING bool_or(sales_price < material_cost)
