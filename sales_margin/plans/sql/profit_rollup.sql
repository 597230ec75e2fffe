SELECT
  CASE grouping(brand, platform, model_code)
    WHEN 0 THEN 'model' WHEN 1 THEN 'platform' WHEN 3 THEN 'brand' ELSE 'total'
  END AS grain,
  brand,
  platform,
  model_code,
  count(*) AS sale_count,
  count(DISTINCT nullif(vin, '')) AS vehicle_count,
  sum(sales_price) AS revenue,
  sum(production_cost) AS production_cost,
  sum(profit) AS profit,
  sum(profit) / sum(sales_price) AS margin
FROM enrich_vehicle_line
GROUP BY ROLLUP (brand, platform, model_code)
HAVING count(*) > 0
