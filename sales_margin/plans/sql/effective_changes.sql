-- Each change that counts, once. A withdrawal has no cost.
SELECT DISTINCT
  options_code, model, change_id, effective_at,
  withdrawn IS TRUE AS withdrawn,
  if(withdrawn OR isnan(material_cost), NULL, material_cost) AS material_cost
FROM cost_changes
WHERE effective_at IS NOT NULL
