SELECT *, published_profit - giveaway_cost - refunded AS net_profit
FROM (
  SELECT
    model_code,
    coalesce(sum(sales_price - production_cost) FILTER (sales_price > 0), 0) AS published_profit,
    coalesce(sum(material_cost) FILTER (sales_price = 0), 0) AS giveaway_cost,
    count(*) FILTER (sales_price = 0 AND material_cost IS NULL) AS uncosted_giveaways,
    coalesce(sum(-sales_price) FILTER (sales_price < 0), 0) AS refunded
  FROM zero_cost_override
  WHERE sales_price IS NOT NULL
  GROUP BY model_code
)
