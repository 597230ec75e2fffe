SELECT DISTINCT * EXCLUDE (received_on) FROM option_sales
