SELECT
  dealer_id,
  count(*) AS sale_count,
  count(*) FILTER (sales_price < usual_price) AS discounted_count,
  sum(sales_price) AS revenue,
  sum(usual_price - sales_price) AS discount,
  sum(usual_price - sales_price) / sum(usual_price) AS discount_rate
FROM (
  SELECT *, median(sales_price) OVER alike AS usual_price, count(*) OVER alike AS group_size
  FROM paid_sales
  WINDOW alike AS (PARTITION BY options_code, model_code)
)
WHERE group_size >= 5 AND sales_price <= 5 * usual_price AND 5 * sales_price >= usual_price
GROUP BY dealer_id
