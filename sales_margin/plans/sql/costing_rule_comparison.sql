SELECT
  costing_rule,
  model_code,
  count(*) AS row_count,
  count(*) FILTER (profit < -0.00001) AS loss_count,
  sum(sales_price) AS revenue,
  sum(production_cost) AS production_cost,
  sum(profit) AS profit
FROM (
  SELECT 'default' AS costing_rule, * FROM transform_job
  UNION ALL SELECT 'average_fallback', * FROM enrich_average_fallback
  UNION ALL SELECT 'keep_nonpositive', * FROM enrich_keep_nonpositive
  UNION ALL SELECT 'all_matches', * FROM enrich_all_matches
)
GROUP BY ALL
