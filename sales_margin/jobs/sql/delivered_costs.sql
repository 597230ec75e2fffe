-- The first cost of every key in the sheet of each sound delivery.
SELECT
  delivery_id,
  cells[list_position(header, 'Options_Code')] AS options_code,
  cells[list_position(header, 'Model')] AS model,
  first(try_cast(amount AS DOUBLE) ORDER BY line_id) AS material_cost
FROM csv_records JOIN sound_deliveries USING (delivery_id)
WHERE dataset = 'options'
GROUP BY ALL
