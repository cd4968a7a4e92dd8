-- The ten most bought products for every user.
-- uses: silver_orders, purchase_history
WITH chart AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, product_id))::INT AS rank, product_id, count(*) AS purchases
    FROM purchase_history
    GROUP BY product_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM silver_orders) JOIN chart ON rank <= 10
