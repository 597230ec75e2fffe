SELECT t.*, min(received_on) AS first_received_on
FROM transform_job t
JOIN clean_vin s
  ON (t.vin, t.options_code, t.option_desc, t.model_text, t.sales_price, t.dealer_id, t.sold_at)
    IS NOT DISTINCT FROM
    (s.vin, s.options_code, s.option_desc, s.model_text, s.sales_price, s.dealer_id, s.sold_at)
GROUP BY ALL
