SELECT * EXCLUDE (raw_vin, raw_price) FROM normalized_sales WHERE vin <> 'unknown'
