-- How many users have each number of orders.
-- uses: silver_orders
SELECT n_orders, count(*) AS n_users
FROM (SELECT count(*) AS n_orders FROM silver_orders GROUP BY user_id)
GROUP BY ALL
