SELECT
  delivery_id,
  count(*) AS sale_count,
  sum(sales_price) AS revenue,
  sum(production_cost) AS production_cost,
  sum(profit) AS profit
FROM end_to_end_etl
GROUP BY delivery_id
