SELECT
  file_id,
  delivery_id,
  dataset,
  destination_name,
  CASE WHEN header_line IS NULL THEN 'failed' ELSE 'landed' END AS status,
  CASE WHEN header_line IS NOT NULL THEN 1 + count(line_id) END AS line_count,
  (strlen(header_line) + coalesce(sum(strlen(line_text)), 0))::BIGINT AS byte_count
FROM source_files LEFT JOIN source_lines USING (file_id)
GROUP BY file_id, delivery_id, dataset, destination_name, header_line
