-- Looks at a product in a session, and how many went on to the cart and to a purchase.
-- uses: silver_clickstream, silver_products
WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, session_id, product_id) AS seen
    FROM silver_clickstream
    WHERE product_id IS NOT NULL
), looks AS (
    SELECT
        product_id,
        min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= seen) AS carted,
        max(event_ts) FILTER (event_type = 'purchase') AS bought
    FROM viewed
    WHERE seen IS NOT NULL
    GROUP BY user_id, session_id, product_id
)
SELECT
    department, count(*) AS n_looks, count(carted) AS n_carted, count(*) FILTER (bought >= carted) AS n_bought,
    n_bought / n_looks AS conversion
FROM looks LEFT JOIN silver_products USING (product_id)
GROUP BY department
