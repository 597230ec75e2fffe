SELECT
  c.*,
  count(sales_price) AS sale_count,
  coalesce(sum(sales_price - coalesce(first_cost, 0.45 * sales_price)), 0) AS profit_first,
  coalesce(sum(sales_price - coalesce(last_cost, 0.45 * sales_price)), 0) AS profit_last
FROM (
  SELECT
    options_code,
    model,
    count(*) AS cost_rows,
    first(cost ORDER BY row_no) AS first_cost,
    last(cost ORDER BY row_no) AS last_cost,
    min(cost) AS min_cost,
    max(cost) AS max_cost
  FROM (SELECT *, if(isnan(material_cost), NULL, material_cost) AS cost FROM option_costs)
  GROUP BY ALL
  HAVING count(DISTINCT cost) + bool_or(cost IS NULL)::INT > 1
) c
LEFT JOIN transform_job s ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
GROUP BY ALL
