SELECT
  s.* REPLACE (nullif(vin, '') AS vin),
  coalesce(c.material_cost, 0.45 * sales_price) AS production_cost,
  sales_price - production_cost AS profit
FROM (
  SELECT DISTINCT *, coalesce(nullif(regexp_extract(model_text, '[A-Z]+[0-9]{3}'), ''), model_text)
    AS model_code
  FROM delivered_sales
  WHERE vin <> 'unknown' AND sales_price > 0
) s
LEFT JOIN delivered_costs c ON s.delivery_id = c.delivery_id
  AND s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
