SELECT
  s.*,
  coalesce(c.material_cost, 0.45 * sales_price) AS production_cost,
  sales_price - production_cost AS profit
FROM (
  SELECT *, coalesce(nullif(regexp_extract(model_text, '[A-Z]+[0-9]{3}'), ''), model_text)
    AS model_code
  FROM filter_positive_price
) s
LEFT JOIN first_cost_lookup c ON s.options_code IS NOT DISTINCT FROM c.options_code
  AND s.model_code IS NOT DISTINCT FROM c.model
