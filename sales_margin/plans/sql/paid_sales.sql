SELECT * FROM coded_sales WHERE sales_price > 0
