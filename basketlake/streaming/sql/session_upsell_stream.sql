-- The ten products most like each session's last viewed one, without those carted or bought in the session.
-- uses: silver_clickstream, similar_products
WITH anchors AS (
    SELECT user_id, session_id, product_id
    FROM silver_clickstream
    WHERE event_type = 'view' AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_ts DESC, event_id DESC) = 1
), taken AS (
    SELECT user_id, session_id, product_id AS other_id
    FROM silver_clickstream
    WHERE event_type IN ('add_to_cart', 'purchase')
), offers AS (
    SELECT user_id, session_id, list(other_id ORDER BY rank)[:10] AS ids
    FROM anchors JOIN similar_products USING (product_id) ANTI JOIN taken USING (user_id, session_id, other_id)
    GROUP BY ALL
)
SELECT user_id, session_id, product_id AS anchor_product_id, coalesce(ids, []) AS suggested_ids
FROM anchors LEFT JOIN offers USING (user_id, session_id)
