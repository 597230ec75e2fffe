SELECT s.*, min(row_no) AS near_row_no, min_by(material_cost, row_no) AS near_cost
FROM (
  SELECT options_code, model_code, count(*) AS sale_count, sum(sales_price) AS revenue
  FROM cost_fallback
  WHERE material_cost IS NULL
  GROUP BY ALL
) s
LEFT JOIN (SELECT * FROM option_costs WHERE NOT isnan(material_cost)) c ON [
  lower(regexp_replace(code, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
  FOR code IN [s.options_code, model_code]
] IS NOT DISTINCT FROM [
  lower(regexp_replace(code, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
  FOR code IN [c.options_code, model]
]
GROUP BY ALL
