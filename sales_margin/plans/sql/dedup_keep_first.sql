SELECT * FROM option_costs
QUALIFY row_number() OVER (PARTITION BY options_code, model ORDER BY row_no) = 1
