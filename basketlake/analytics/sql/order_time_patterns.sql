-- Orders by weekday and hour, with all subtotals.
-- uses: silver_orders
SELECT order_dow, order_hour_of_day, count(*) AS n_orders
FROM silver_orders
GROUP BY CUBE (order_dow, order_hour_of_day)
HAVING n_orders > 0
