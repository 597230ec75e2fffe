SELECT
  s.* EXCLUDE (production_cost, profit, turn),
  CASE
    WHEN turn <= matched_count THEN 'refunded'
    WHEN suspect.sales_price IS NOT NULL THEN 'held'
    ELSE 'kept'
  END AS status,
  CASE
    WHEN median_cost IS NOT NULL THEN 'median'
    WHEN sheet.material_cost IS NOT NULL THEN 'sheet'
    WHEN near_cost IS NOT NULL THEN 'near'
    ELSE 'fallback'
  END AS cost_source,
  coalesce(median_cost, near_cost, s.production_cost) AS production_cost,
  s.profit AS old_profit,
  if(status = 'kept', s.sales_price - coalesce(median_cost, near_cost, s.production_cost), 0)
    AS profit
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vin, options_code, sales_price
    ORDER BY sold_at NULLS LAST, option_desc NULLS LAST, model_text NULLS LAST, dealer_id NULLS LAST
  ) AS turn
  FROM transform_job
) s
LEFT JOIN refund_matching r
  ON r.vin = s.vin AND r.options_code = s.options_code AND r.amount = s.sales_price
LEFT JOIN (SELECT DISTINCT options_code, model_code, sales_price FROM price_outliers) suspect
  ON suspect.options_code IS NOT DISTINCT FROM s.options_code
  AND suspect.model_code IS NOT DISTINCT FROM s.model_code
  AND suspect.sales_price = s.sales_price
LEFT JOIN first_cost_lookup sheet
  ON sheet.options_code IS NOT DISTINCT FROM s.options_code
  AND sheet.model IS NOT DISTINCT FROM s.model_code
LEFT JOIN cost_outliers slipped ON slipped.row_no = sheet.row_no
LEFT JOIN missing_cost_worklist missing
  ON missing.options_code IS NOT DISTINCT FROM s.options_code
  AND missing.model_code IS NOT DISTINCT FROM s.model_code
