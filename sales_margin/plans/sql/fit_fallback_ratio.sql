SELECT
  model_code,
  sale_count,
  fitted_ratio,
  CASE WHEN at_default < 0.000001 THEN 0 ELSE at_default END AS default_error,
  CASE WHEN at_fit < 0.000001 THEN 0 ELSE at_fit END AS fitted_error
FROM (
  SELECT
    model_code,
    count(*) AS sale_count,
    any_value(ratio) AS fitted_ratio,
    avg(abs(production_cost - 0.45 * sales_price)) AS at_default,
    avg(abs(production_cost - ratio * sales_price)) AS at_fit
  FROM (
    SELECT *, sum(production_cost) OVER model / sum(sales_price) OVER model AS ratio
    FROM cost_fallback
    WHERE material_cost IS NOT NULL
    WINDOW model AS (PARTITION BY model_code)
  )
  GROUP BY model_code
)
