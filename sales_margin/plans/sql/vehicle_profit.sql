SELECT
  vin,
  count(*) AS sale_count,
  count(DISTINCT options_code) AS option_count,
  count(*) FILTER (profit < 0) AS loss_count,
  sum(sales_price) AS revenue,
  sum(production_cost) AS production_cost,
  sum(profit) AS profit,
  sum(profit) / sum(sales_price) AS margin,
  first(options_code ORDER BY round(profit, 4) DESC, options_code NULLS LAST) AS best_options_code
FROM transform_job
WHERE vin <> ''
GROUP BY vin
