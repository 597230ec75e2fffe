SELECT
  f.file_id,
  f.dataset,
  CASE
    WHEN f.header_line IS NULL THEN 'missing'
    WHEN f.missing_columns <> '' THEN 'missing_column'
    WHEN count(fault) > 0 THEN 'bad_records'
    ELSE 'ok'
  END AS verdict,
  f.missing_columns,
  CASE WHEN f.header_line IS NOT NULL THEN count(line_id) END AS record_count,
  CASE WHEN f.header_line IS NOT NULL THEN count(fault) END AS bad_count,
  min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id
FROM csv_headers f LEFT JOIN csv_records r ON f.file_id = r.file_id
GROUP BY f.file_id, f.dataset, f.header_line, f.missing_columns
