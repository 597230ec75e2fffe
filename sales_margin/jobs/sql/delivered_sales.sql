-- The sales records of the sound deliveries, with the VIN stripped and in lower case.
SELECT delivery_id, s.* EXCLUDE (line_id, file_id) REPLACE (
  lower(regexp_replace(vin, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS vin
)
FROM csv_scan s JOIN source_files USING (file_id) JOIN sound_deliveries USING (delivery_id)
