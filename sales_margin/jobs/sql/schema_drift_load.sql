SELECT
  file_id,
  column_name,
  count(*) AS row_count,
  count(cells[list_position([lower(name) FOR name IN header], column_name)]) AS filled_count
FROM csv_records
JOIN (SELECT DISTINCT dataset, lower(unnest(header)) AS column_name FROM csv_headers)
  USING (dataset)
WHERE dataset = 'sales' AND coalesce(fault = 'bad_amount', true)
GROUP BY file_id, column_name
