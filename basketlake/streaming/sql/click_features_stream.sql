-- The click features with the time of each pair's last event.
-- uses: silver_clickstream, click_features
SELECT *
FROM click_features
JOIN (SELECT user_id, product_id, max(event_ts) AS last_event_ts FROM silver_clickstream GROUP BY ALL)
    USING (user_id, product_id)
