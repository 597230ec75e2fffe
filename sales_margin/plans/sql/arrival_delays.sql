SELECT
  *,
  sum(revenue) OVER (PARTITION BY sale_month ORDER BY months_late)
    / sum(revenue) OVER (PARTITION BY sale_month) AS known_share
FROM (
  SELECT
    date_trunc('month', sold_at)::DATE AS sale_month,
    date_diff('month', sold_at::DATE, first_received_on)::INTEGER AS months_late,
    count(*) AS sale_count,
    sum(sales_price) AS revenue
  FROM (
    SELECT sold_at, sales_price, min(received_on) AS first_received_on
    FROM clean_vin
    WHERE sales_price > 0 AND sold_at IS NOT NULL
    GROUP BY vin, options_code, option_desc, model_text, sales_price, dealer_id, sold_at
  )
  GROUP BY ALL
)
