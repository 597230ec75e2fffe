WITH yearly AS (
  SELECT
    model_code, options_code, year(timezone('UTC', sold_at))::INT AS sale_year,
    count(*) AS n, avg(sales_price) AS p, avg(production_cost) AS c, sum(profit) AS profit
  FROM enrich_cost_at_sale
  WHERE sold_at IS NOT NULL
  GROUP BY ALL
), effects AS (
  SELECT
    coalesce(y1.model_code, y0.model_code) AS model_code,
    coalesce(y1.sale_year, y0.sale_year + 1) AS sale_year,
    sum(y0.profit) AS previous_profit,
    sum(y1.profit) AS profit,
    sum((y1.n - y0.n) * (y0.p - y0.c)) AS volume_effect,
    sum(y1.n * (y1.p - y0.p)) AS price_effect,
    sum(y1.n * (y0.c - y1.c)) AS cost_effect,
    sum(y1.profit) FILTER (y0.n IS NULL) AS added_effect,
    -sum(y0.profit) FILTER (y1.n IS NULL) AS dropped_effect
  FROM yearly y0
  FULL JOIN yearly y1 ON y0.model_code IS NOT DISTINCT FROM y1.model_code
    AND y0.options_code IS NOT DISTINCT FROM y1.options_code
    AND y0.sale_year + 1 = y1.sale_year
  GROUP BY ALL
)
SELECT
  model_code, sale_year, previous_profit, profit,
  if(abs(COLUMNS('.*_effect')) >= 0.000001, COLUMNS('.*_effect'), 0)
FROM effects
WHERE previous_profit IS NOT NULL AND profit IS NOT NULL
