SELECT * EXCLUDE (material_cost), sales_price - production_cost AS profit
FROM zero_cost_override
WHERE sales_price IS NOT NULL
