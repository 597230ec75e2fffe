-- Every raw row with its VIN stripped and in lower case, and NaN as null.
SELECT * REPLACE (
  lower(regexp_replace(vin, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS vin,
  if(isnan(sales_price), NULL, sales_price) AS sales_price
), vin AS raw_vin, sales_price AS raw_price
FROM option_sales
