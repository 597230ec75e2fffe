WITH months AS (
  SELECT
    model_code,
    date_trunc('month', timezone('UTC', sold_at))::DATE AS sale_month,
    count(*) AS sale_count,
    sum(sales_price) AS revenue,
    sum(profit) AS profit
  FROM transform_job
  WHERE sold_at IS NOT NULL
  GROUP BY ALL
)
SELECT
  m.*,
  m.profit / m.revenue AS margin,
  sum(o.profit) FILTER (datediff('month', o.sale_month, m.sale_month) = 1) AS previous_profit,
  sum(o.profit) / sum(o.revenue) AS trailing_margin
FROM months m
JOIN months o ON m.model_code IS NOT DISTINCT FROM o.model_code
  AND datediff('month', o.sale_month, m.sale_month) BETWEEN 0 AND 2
GROUP BY ALL
