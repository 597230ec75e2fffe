SELECT
  delivery_id,
  count(*) AS sale_count,
  count(*) FILTER (delivery_id > first_sent) AS resent_count,
  coalesce(sum(sales_price) FILTER (delivery_id > first_sent), 0) AS resent_revenue
FROM (
  SELECT sales_price, min(delivery_id) AS first_sent, list(DISTINCT delivery_id) AS senders
  FROM delivered_sales
  WHERE vin <> 'unknown' AND sales_price > 0
  GROUP BY vin, options_code, option_desc, model_text, sales_price, dealer_id, sold_at
), unnest(senders) AS sent(delivery_id)
GROUP BY delivery_id
