SELECT
  vin,
  options_code,
  count(*) AS sale_count,
  min(sales_price) AS min_price,
  max(sales_price) AS max_price,
  sum(sales_price) - max(sales_price) AS excess_revenue,
  min(sold_at) AS first_sold_at,
  max(sold_at) AS last_sold_at
FROM clean_sales
WHERE vin <> '' AND options_code IS NOT NULL AND sales_price > 0
GROUP BY ALL
HAVING count(*) > 1
