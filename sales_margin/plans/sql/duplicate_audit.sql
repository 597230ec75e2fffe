SELECT
  (SELECT count(*) FROM clean_vin) AS rows_before,
  (SELECT count(*) FROM clean_sales) AS rows_after,
  (SELECT count(*) FROM clean_vin) - (SELECT count(*) FROM clean_sales) AS duplicates_removed,
  (SELECT count(*) FROM clean_vin) > (SELECT count(*) FROM clean_sales) AS has_duplicates
