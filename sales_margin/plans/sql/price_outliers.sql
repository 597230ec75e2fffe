SELECT *, CASE WHEN sales_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM (
  SELECT *, count(*) OVER pair AS group_size, median(sales_price) OVER pair AS median_price
  FROM coded_sales
  WHERE sales_price > 0
  WINDOW pair AS (PARTITION BY options_code, model_code)
)
WHERE group_size >= 5 AND (sales_price > 5 * median_price OR 5 * sales_price < median_price)
