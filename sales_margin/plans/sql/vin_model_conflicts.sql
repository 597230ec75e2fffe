SELECT
  vin,
  count(*) AS model_count,
  first(model_code ORDER BY n DESC, model_code) AS main_model_code,
  max(n) AS main_rows,
  (sum(n) - max(n))::BIGINT AS other_rows
FROM (
  SELECT vin, model_code, count(*) AS n
  FROM coded_sales
  WHERE vin <> '' AND model_text IS NOT NULL
  GROUP BY ALL
)
GROUP BY vin
HAVING count(*) > 1
