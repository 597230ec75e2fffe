-- The cleaned sales with their model code.
SELECT
  *,
  coalesce(nullif(regexp_extract(model_text, '[A-Z]+[0-9]{3}'), ''), model_text) AS model_code
FROM clean_sales
