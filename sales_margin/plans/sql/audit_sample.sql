SELECT
  model_code,
  vin,
  count(*) AS sale_count,
  sum(sales_price) AS revenue,
  sum(profit) AS profit,
  greatest(count(*) OVER (PARTITION BY model_code) / 25, 1) AS weight
FROM transform_job
WHERE vin <> ''
GROUP BY model_code, vin
QUALIFY row_number() OVER (PARTITION BY model_code ORDER BY sha256(vin)) <= 25
