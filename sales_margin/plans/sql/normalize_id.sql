SELECT raw_vin, vin, count(*) AS row_count FROM normalized_sales GROUP BY ALL
