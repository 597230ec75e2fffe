SELECT * EXCLUDE (model_code, material_cost) FROM join_cost_candidates
