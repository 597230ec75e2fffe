SELECT *, row_count / sum(row_count) OVER (PARTITION BY dealer_id) AS share
FROM (
  SELECT dealer_id, CASE
    WHEN vin IS NULL THEN 'missing'
    WHEN vin = 'unknown' THEN 'unknown'
    WHEN vin = '' THEN 'empty'
    WHEN length(vin) <> 17 THEN 'wrong_length'
    WHEN regexp_matches(vin, '[^0-9a-z]|[ioq]') THEN 'bad_character'
    WHEN replace(vin, vin[1], '') = '' THEN 'filler'
    ELSE 'well_formed'
  END AS vin_class, count(*) AS row_count
  FROM normalized_sales
  GROUP BY ALL
)
