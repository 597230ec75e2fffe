SELECT
  line_id,
  file_id,
  CASE WHEN missing_columns <> '' THEN 'missing_column' ELSE fault END AS reason,
  line_text
FROM csv_records
WHERE dataset IN ('sales', 'options') AND reason IS NOT NULL
