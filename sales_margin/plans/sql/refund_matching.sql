-- Walks each group's bookings in order, counting the sales that are still open.
SELECT
  vin,
  options_code,
  abs(sales_price) AS amount,
  count(*) FILTER (sales_price > 0) AS sale_count,
  count(*) FILTER (sales_price < 0) AS refund_count,
  sale_count - list_reduce(
    list(sign(sales_price)::INT ORDER BY sold_at, sales_price DESC),
    lambda still_open, step: greatest(still_open + step, 0),
    0
  ) AS matched_count,
  abs(sales_price) * matched_count AS refunded_revenue
FROM clean_sales
WHERE vin <> '' AND options_code IS NOT NULL AND sold_at IS NOT NULL AND sales_price <> 0
GROUP BY vin, options_code, abs(sales_price)
HAVING refund_count > 0
