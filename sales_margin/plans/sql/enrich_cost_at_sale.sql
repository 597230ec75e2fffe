SELECT
  * EXCLUDE (sale_no, cost, change_id)
    REPLACE (cost AS production_cost, sales_price - cost AS profit),
  change_id
FROM (
  SELECT s.*, c.change_id, CASE
    WHEN c.change_id IS NULL THEN production_cost
    ELSE coalesce(c.material_cost, 0.45 * sales_price)
  END AS cost
  FROM (SELECT *, row_number() OVER () AS sale_no FROM transform_job) s
  LEFT JOIN effective_changes c ON s.options_code IS NOT DISTINCT FROM c.options_code
    AND s.model_code IS NOT DISTINCT FROM c.model
    AND c.effective_at <= s.sold_at
  QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY effective_at DESC, change_id DESC) = 1
)
