SELECT *, CASE
  WHEN cumulative_share IS NULL THEN 'none'
  WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY profit_rank) < 0.8 THEN 'A'
  WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY profit_rank) < 0.95 THEN 'B'
  ELSE 'C'
END AS tier
FROM (
  SELECT
    options_code,
    profit,
    row_number() OVER ranking AS profit_rank,
    CASE WHEN round(profit, 4) > 0
      THEN sum(profit) OVER ranking / sum(profit) FILTER (round(profit, 4) > 0) OVER ()
    END AS cumulative_share
  FROM (
    SELECT options_code, sum(profit) AS profit
    FROM transform_job
    WHERE options_code IS NOT NULL
    GROUP BY ALL
  )
  WINDOW ranking AS (ORDER BY round(profit, 4) DESC, options_code)
)
