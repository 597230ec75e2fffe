-- Each option on each vehicle once, with the vehicles that carry it and the vehicles in all.
SELECT
  *,
  count(*) OVER (PARTITION BY options_code) AS carriers,
  count(DISTINCT vin) OVER () AS vehicles
FROM (
  SELECT DISTINCT vin, options_code
  FROM clean_vin
  WHERE vin <> '' AND options_code IS NOT NULL AND sales_price >= 0
)
