SELECT
  * EXCLUDE (material_cost, material_cost_avg),
  coalesce(material_cost, material_cost_avg, 0.45 * sales_price) AS production_cost,
  sales_price - production_cost AS profit
FROM join_cost_candidates
WHERE sales_price > 0
