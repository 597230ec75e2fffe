-- Each file with the names in its header, and the required ones that are not among them.
SELECT *, CASE WHEN header_line IS NOT NULL THEN coalesce(
  array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), ''
) END AS missing_columns
FROM (
  SELECT
    *,
    regexp_replace(header_line, '^\x{feff}', '') || ',' AS text,
    CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+') THEN [
      CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
      FOR field IN regexp_extract_all(text, '("([^"]|"")*"|[^",]*),', 1)
    ] ELSE [] END AS header,
    CASE dataset
      WHEN 'sales' THEN ['VIN', 'Options_Code', 'Model_Text', 'Sales_Price']
      WHEN 'options' THEN ['Options_Code', 'Model', 'Material_Cost']
      ELSE []
    END AS required,
    CASE dataset WHEN 'sales' THEN 'Sales_Price' WHEN 'options' THEN 'Material_Cost' END
      AS amount_name
  FROM source_files
)
