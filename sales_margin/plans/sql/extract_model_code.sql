SELECT
  model_text,
  coalesce(nullif(regexp_extract(model_text, '[A-Z]+[0-9]{3}'), ''), model_text) AS model_code,
  coalesce(regexp_matches(model_text, '[A-Z]+[0-9]{3}'), false) AS has_code,
  count(*) AS row_count
FROM option_sales
GROUP BY model_text
