SELECT
  timezone('UTC', sold_at)::DATE AS sale_day,
  model_code,
  count(*) AS sale_count,
  count(*) FILTER (profit < 0) AS loss_count,
  sum(sales_price) AS revenue,
  sum(profit) AS profit
FROM transform_job
WHERE sold_at IS NOT NULL
GROUP BY ALL
