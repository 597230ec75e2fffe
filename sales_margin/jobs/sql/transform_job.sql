SELECT * EXCLUDE (material_cost), sales_price - production_cost AS profit FROM cost_fallback
