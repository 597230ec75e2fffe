SELECT
  model_code,
  count(*) AS sale_count,
  count(material_cost) AS exact_count,
  count(row_no) - count(material_cost) AS null_cost_count,
  count(listed) - count(row_no) AS other_model_count,
  count(*) - count(listed) AS unknown_option_count,
  sum(sales_price) AS revenue,
  coalesce(sum(sales_price) FILTER (material_cost IS NULL), 0) / sum(sales_price) AS fallback_share
FROM transform_job s
LEFT JOIN first_cost_lookup c ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
LEFT JOIN (SELECT DISTINCT options_code, true AS listed FROM option_costs) o
  ON s.options_code IS NOT DISTINCT FROM o.options_code
GROUP BY model_code
