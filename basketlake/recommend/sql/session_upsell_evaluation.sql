-- How often each kind of suggestion for the last other product viewed names the product that is carted.
-- uses: silver_clickstream, similar_products, bought_together, popularity_baseline
WITH carted AS (
    SELECT user_id, session_id, product_id AS other_id, min(event_ts) AS carted_at
    FROM silver_clickstream
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
), cases AS (
    SELECT product_id, other_id
    FROM carted JOIN silver_clickstream USING (user_id, session_id)
    WHERE event_type = 'view' AND product_id <> other_id AND event_ts < carted_at
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, other_id ORDER BY event_ts DESC, event_id DESC) = 1
), hits AS (
    SELECT 'similar' AS suggester, rank FROM cases JOIN similar_products USING (product_id, other_id) WHERE rank <= 10
    UNION ALL SELECT 'together', rank FROM cases JOIN bought_together USING (product_id, other_id)
    UNION ALL
    SELECT 'popularity', rank
    FROM cases JOIN (SELECT DISTINCT product_id AS other_id, rank FROM popularity_baseline) AS chart USING (other_id)
)
SELECT
    suggester, n_cases, count(rank) AS n_hits, count(rank) / nullif(n_cases, 0) AS hit_rate,
    coalesce(sum(1 / log2(rank + 1)), 0) / nullif(n_cases, 0) AS ndcg_at_10
FROM (SELECT unnest(['similar', 'together', 'popularity']) AS suggester, count(*) AS n_cases FROM cases) AS everyone
LEFT JOIN hits USING (suggester)
GROUP BY suggester, n_cases
