SELECT model_text, model_code, repaired_code, row_count
FROM (
  SELECT
    *,
    array_to_string([
      if(unicode(letter) BETWEEN 65296 AND 65370, chr(unicode(letter) - 65248), letter)
      FOR letter IN regexp_extract_all(model_text, '(?s).')
    ], '') AS narrow_text,
    [
      upper(translate(code, ' -', ''))
      FOR code IN regexp_extract_all(narrow_text, '[A-Za-z]+[ -]?[0-9]{3}')
    ] AS codes,
    [code FOR code IN codes IF list_contains(models, code)][1] AS repaired_code
  FROM extract_model_code, (SELECT list(DISTINCT model) AS models FROM option_costs)
)
WHERE repaired_code <> model_code
