WITH RECURSIVE holders AS (
  SELECT vin, [options_code] AS members, vehicles FROM vehicle_options
  WHERE carriers >= greatest(10, vehicles / 100)
  UNION ALL
  SELECT h.vin, list_append(h.members, o.options_code), h.vehicles
  FROM holders h JOIN vehicle_options o ON h.vin = o.vin AND o.options_code > h.members[-1]
  QUALIFY count(*) OVER (PARTITION BY h.members, o.options_code) >= greatest(10, h.vehicles / 100)
)
SELECT
  array_to_string(members, '|') AS bundle,
  len(members)::INT AS bundle_size,
  count(*) AS vehicle_count,
  count(*) / vehicles AS support
FROM holders
WHERE len(members) > 1
GROUP BY members, vehicles
