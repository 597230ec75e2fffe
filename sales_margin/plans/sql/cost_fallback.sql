SELECT *, coalesce(material_cost, 0.45 * sales_price) AS production_cost
FROM join_exact_cost
WHERE sales_price > 0
