SELECT *, CASE WHEN sales_price <= 0 THEN 0 ELSE coalesce(material_cost, 0.45 * sales_price) END
  AS production_cost
FROM join_exact_cost
