SELECT
  a.options_code AS option_a,
  b.options_code AS option_b,
  count(*) AS both_count,
  a.carriers AS count_a,
  b.carriers AS count_b,
  count(*) * a.vehicles / (a.carriers * b.carriers) AS lift
FROM vehicle_options a
JOIN vehicle_options b ON a.vin = b.vin AND a.options_code < b.options_code
GROUP BY a.options_code, b.options_code, a.carriers, b.carriers, a.vehicles
HAVING count(*) >= 5 AND count(*) >= a.vehicles / 10000
