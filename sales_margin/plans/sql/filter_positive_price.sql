SELECT * FROM option_sales WHERE sales_price > 0 AND NOT isnan(sales_price)
