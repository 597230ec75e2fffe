WITH cells AS (
  SELECT 'option_sales' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
      SELECT * REPLACE (if(isnan(sales_price), NULL, sales_price) + 0 AS sales_price)
      FROM option_sales
    )
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'option_costs', * FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
      SELECT * REPLACE (if(isnan(material_cost), NULL, material_cost) + 0 AS material_cost)
      FROM option_costs
    )
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'vehicle_lines', *
  FROM vehicle_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
  SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
), described AS (
  SELECT 'option_sales' AS table_name, * FROM (DESCRIBE option_sales)
  UNION ALL SELECT 'option_costs', * FROM (DESCRIBE option_costs)
  UNION ALL SELECT 'vehicle_lines', * FROM (DESCRIBE vehicle_lines)
)
SELECT
  table_name,
  column_name,
  coalesce(sum(n), 0)::BIGINT AS row_count,
  coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
  count(cell) AS distinct_count,
  coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
  CASE WHEN column_type = 'VARCHAR' THEN coalesce(
    sum(n) FILTER (regexp_matches(cell, '^[\t-\r\x1c-\x1f\x85\pZ]|[\t-\r\x1c-\x1f\x85\pZ]$')), 0
  )::BIGINT END AS padded_count,
  CASE WHEN column_type = 'VARCHAR' THEN max(length(cell)) END AS max_length
FROM described LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
