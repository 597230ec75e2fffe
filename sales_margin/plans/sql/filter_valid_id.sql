SELECT * EXCLUDE (raw_vin, raw_price) REPLACE (raw_vin AS vin, raw_price AS sales_price)
FROM normalized_sales s
WHERE s.vin <> 'unknown'
