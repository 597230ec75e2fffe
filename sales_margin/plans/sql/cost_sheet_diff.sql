SELECT * REPLACE (if(abs(profit_effect) >= 0.000001, profit_effect, 0) AS profit_effect)
FROM (
  SELECT
    k.*,
    count(profit) AS sale_count,
    sum(coalesce(old_cost, 0.45 * sales_price) - production_cost) AS profit_effect
  FROM (
    SELECT
      p.delivery_id,
      options_code,
      model,
      previous_delivery_id,
      CASE
        WHEN min(c.delivery_id) = p.delivery_id THEN 'added'
        WHEN max(c.delivery_id) < p.delivery_id THEN 'dropped'
        ELSE 'changed'
      END AS change_kind,
      max(material_cost) FILTER (c.delivery_id < p.delivery_id) AS old_cost,
      max(material_cost) FILTER (c.delivery_id = p.delivery_id) AS new_cost
    FROM (
      SELECT delivery_id, lag(delivery_id) OVER (ORDER BY delivery_id) AS previous_delivery_id
      FROM sound_deliveries
    ) p
    JOIN delivered_costs c ON c.delivery_id BETWEEN previous_delivery_id AND p.delivery_id
    GROUP BY p.delivery_id, options_code, model, previous_delivery_id
    HAVING count(*) = 1 OR old_cost IS DISTINCT FROM new_cost
  ) k
  LEFT JOIN end_to_end_etl s ON s.delivery_id = k.delivery_id
    AND s.options_code IS NOT DISTINCT FROM k.options_code
    AND s.model_code IS NOT DISTINCT FROM k.model
  GROUP BY ALL
)
