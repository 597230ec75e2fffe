WITH RECURSIVE used AS (
  SELECT vin, dealer_id, sold_at, count(*) AS n FROM clean_sales WHERE length(vin) = 17 GROUP BY ALL
), links AS (
  SELECT DISTINCT a.vin, b.vin AS other
  FROM used a JOIN used b USING (dealer_id, sold_at)
  WHERE len([place FOR place IN range(1, 18) IF a.vin[place] <> b.vin[place]]) = 1
), reach AS (
  SELECT vin, other FROM links
  UNION
  SELECT reach.vin, links.other FROM reach JOIN links ON reach.other = links.vin
), sizes AS (
  SELECT vin, sum(n)::BIGINT AS row_count FROM used GROUP BY vin
)
SELECT
  reach.vin,
  first(other ORDER BY theirs.row_count DESC, other) AS suggested_vin,
  count(*) AS cluster_size,
  own.row_count
FROM reach JOIN sizes own ON own.vin = reach.vin JOIN sizes theirs ON theirs.vin = other
GROUP BY reach.vin, own.row_count
