SELECT
  model_code,
  options_code,
  count(DISTINCT vin) AS vehicle_count,
  count(DISTINCT vin) FILTER (sales_price > 0) AS paying_count,
  model_vehicles,
  vehicle_count / model_vehicles AS take_rate
FROM (
  SELECT *, count(DISTINCT vin) OVER (PARTITION BY model_code) AS model_vehicles
  FROM coded_sales
  WHERE vin <> '' AND options_code IS NOT NULL AND model_text IS NOT NULL AND sales_price >= 0
)
GROUP BY model_code, options_code, model_vehicles
