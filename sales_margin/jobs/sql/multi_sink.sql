SELECT destination, count(*) AS sale_count, sum(sales_price) AS revenue, sum(profit) AS profit
FROM (SELECT unnest(['published', 'archive']) AS destination, * FROM transform_job)
GROUP BY destination
