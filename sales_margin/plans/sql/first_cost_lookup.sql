SELECT options_code, model, if(isnan(material_cost), NULL, material_cost) AS material_cost, row_no
FROM dedup_keep_first
