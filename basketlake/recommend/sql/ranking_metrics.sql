-- Precision, recall and NDCG at 10 of the global and the personal best sellers.
-- uses: last_order_holdout
WITH users AS (
    SELECT user_id, count(*) AS n_bought, unnest(['popularity', 'buy_again']) AS recommender
    FROM last_order_holdout
    WHERE in_truth
    GROUP BY user_id
), chart AS (
    SELECT product_id, row_number() OVER (ORDER BY sum(history_count) DESC, product_id) AS rank
    FROM last_order_holdout
    WHERE history_count > 0
    GROUP BY product_id
), listed AS (
    SELECT 'popularity' AS recommender, user_id, in_truth, rank FROM last_order_holdout JOIN chart USING (product_id)
    UNION ALL
    SELECT
        'buy_again', user_id, in_truth, row_number() OVER (PARTITION BY user_id ORDER BY history_count DESC, product_id)
    FROM last_order_holdout
    WHERE history_count > 0
), per_user AS (
    SELECT recommender, user_id, n_bought, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM users LEFT JOIN (FROM listed WHERE in_truth AND rank <= 10) USING (recommender, user_id)
    GROUP BY ALL
)
SELECT
    recommender, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_bought) AS recall_at_10,
    avg(gain / list_sum(list_transform(range(least(n_bought, 10)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_10
FROM (VALUES ('popularity'), ('buy_again')) AS recommenders (recommender) LEFT JOIN per_user USING (recommender)
GROUP BY ALL
