SELECT s.*, a.material_cost_avg
FROM join_exact_cost s
LEFT JOIN (
  SELECT options_code, avg(material_cost) AS material_cost_avg FROM first_cost_lookup GROUP BY ALL
) a ON s.options_code = a.options_code
