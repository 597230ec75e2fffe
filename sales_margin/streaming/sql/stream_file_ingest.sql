SELECT
  r.file_id,
  count(s.line_id) AS accepted_count,
  count(*) - count(s.line_id) AS quarantined_count,
  coalesce(sum(sales_price) FILTER (sales_price > 0), 0) AS positive_revenue
FROM csv_records r LEFT JOIN csv_scan s ON r.line_id = s.line_id
WHERE dataset = 'sales'
GROUP BY r.file_id
