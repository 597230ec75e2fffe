SELECT
  date_trunc('month', timezone('UTC', sold_at))::DATE AS sale_month,
  count(*) FILTER (first_received_on < DATE '2024-12-01') AS rows_before,
  count(*) AS rows_after,
  sum(profit) AS profit,
  rows_after > rows_before AS rewritten
FROM incremental_load
GROUP BY sale_month
