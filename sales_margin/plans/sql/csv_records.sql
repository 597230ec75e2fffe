-- Each non-empty line of a file that exists, with its values and what is wrong with it.
SELECT
  *,
  cells[list_position(header, amount_name)] AS amount,
  CASE
    WHEN broken THEN 'broken_quoting'
    WHEN len(cells) > len(header) THEN 'too_many_fields'
    WHEN NOT regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      THEN 'bad_amount'
  END AS fault
FROM (
  SELECT *, [
    CASE WHEN cell NOT IN (
      '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN cell END
    FOR cell IN [
      CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
      FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ]
  ] AS cells,
  NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS broken
  FROM source_lines JOIN csv_headers USING (file_id)
  WHERE line_text <> '' AND header_line IS NOT NULL
)
