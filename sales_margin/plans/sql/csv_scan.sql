SELECT
  line_id,
  file_id,
  cells[list_position(header, 'VIN')] AS vin,
  cells[list_position(header, 'Options_Code')] AS options_code,
  cells[list_position(header, 'Option_Desc')] AS option_desc,
  cells[list_position(header, 'Model_Text')] AS model_text,
  try_cast(amount AS DOUBLE) AS sales_price,
  try_cast(regexp_extract(cells[list_position(header, 'Dealer_Id')], '^ *([+-]?\d+) *$', 1)
    AS BIGINT) AS dealer_id,
  timezone('UTC', try_strptime(
    regexp_extract(
      cells[list_position(header, 'Sold_At')], '^ *(\d{4}(-\d\d){2} \d\d(:\d\d){2}) *$', 1
    ),
    '%Y-%m-%d %H:%M:%S'
  )) AS sold_at
FROM csv_records
WHERE dataset = 'sales' AND missing_columns = '' AND fault IS NULL
