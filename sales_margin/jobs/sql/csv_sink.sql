SELECT * REPLACE (
  nullif(vin, '') AS vin,
  nullif(options_code, '') AS options_code,
  nullif(option_desc, '') AS option_desc,
  nullif(model_text, '') AS model_text,
  nullif(model_code, '') AS model_code
)
FROM transform_job
