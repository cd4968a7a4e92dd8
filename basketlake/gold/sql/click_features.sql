-- Views, purchases and their ratio by user and product.
-- uses: silver_clickstream
SELECT
    user_id, product_id,
    count(*) FILTER (event_type = 'view') AS session_view_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    purchase_events / nullif(session_view_count, 0) AS view_to_purchase_ratio
FROM silver_clickstream
WHERE product_id IS NOT NULL
GROUP BY user_id, product_id
