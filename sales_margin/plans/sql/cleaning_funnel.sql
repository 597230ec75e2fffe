SELECT
  date_trunc('month', received_on)::DATE AS received_month,
  count(*) AS rows_in,
  count(*) FILTER (class = 'null_vin') AS null_vin,
  count(*) FILTER (class = 'unknown_vin') AS unknown_vin,
  count(*) FILTER (class = 'duplicate') AS duplicates,
  count(*) FILTER (class = 'null_price') AS null_price,
  count(*) FILTER (class = 'zero_price') AS zero_price,
  count(*) FILTER (class = 'negative_price') AS negative_price,
  count(*) FILTER (class = 'kept') AS kept
FROM (
  SELECT received_on, CASE
    WHEN vin IS NULL THEN 'null_vin'
    WHEN vin = 'unknown' THEN 'unknown_vin'
    WHEN row_number() OVER (
      PARTITION BY vin, options_code, option_desc, model_text, sales_price, dealer_id, sold_at
      ORDER BY received_on
    ) > 1 THEN 'duplicate'
    WHEN sales_price IS NULL THEN 'null_price'
    WHEN sales_price = 0 THEN 'zero_price'
    WHEN sales_price < 0 THEN 'negative_price'
    ELSE 'kept'
  END AS class
  FROM normalized_sales
)
GROUP BY ALL
