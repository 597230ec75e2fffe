SELECT
  (SELECT count(*) FROM option_sales) AS rows_read,
  count(*) AS rows_valid,
  count(*) FILTER (sales_price > 0) AS rows_paid,
  CASE WHEN rows_valid = 0 THEN 'stop' WHEN rows_paid = 0 THEN 'header_only' ELSE 'publish' END
    AS outcome
FROM clean_vin
