SELECT
  delivery_id,
  CASE WHEN valid IS NULL THEN 'failed' WHEN valid = 0 THEN 'empty' ELSE 'written' END AS status,
  records AS rows_read,
  valid AS rows_valid,
  valid - kept AS duplicates_removed,
  paid AS rows_written
FROM (SELECT DISTINCT delivery_id FROM source_files)
LEFT JOIN (
  SELECT
    delivery_id,
    coalesce(sum(copies), 0)::BIGINT AS records,
    coalesce(sum(copies) FILTER (vin <> 'unknown'), 0)::BIGINT AS valid,
    count(*) FILTER (vin <> 'unknown') AS kept,
    count(*) FILTER (vin <> 'unknown' AND sales_price > 0) AS paid
  FROM sound_deliveries
  LEFT JOIN (SELECT *, count(*) AS copies FROM delivered_sales GROUP BY ALL) USING (delivery_id)
  GROUP BY delivery_id
) USING (delivery_id)
