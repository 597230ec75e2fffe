SELECT
  file_id,
  column_no::INT AS column_no,
  column_name,
  CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+'))
      THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
    WHEN count(cell) = count(try_strptime(cell, '%Y-%m-%d %H:%M:%S'))
      FILTER (regexp_full_match(cell, '\d{4}(-\d\d){2} \d\d(:\d\d){2}')) THEN 'timestamp'
    ELSE 'string'
  END AS detected_type,
  count(line_id) - count(cell) AS null_count,
  count(cell) AS value_count
FROM (
  SELECT c.*, line_id, trim(cells[column_no], ' ') AS cell
  FROM (
    SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
    FROM csv_headers
  ) c
  LEFT JOIN csv_records r ON c.file_id = r.file_id AND coalesce(fault = 'bad_amount', true)
)
GROUP BY file_id, column_no, column_name
