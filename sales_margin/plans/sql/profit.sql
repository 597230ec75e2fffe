SELECT vin, options_code, model_code, sales_price, production_cost, profit FROM transform_job
