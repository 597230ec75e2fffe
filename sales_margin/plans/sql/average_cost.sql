SELECT options_code, avg(material_cost) AS material_cost
FROM select_columns
WHERE options_code IS NOT NULL
GROUP BY ALL
