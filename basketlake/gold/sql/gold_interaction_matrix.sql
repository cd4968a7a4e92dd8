-- Purchase counts by user and product.
-- uses: purchase_history
SELECT user_id, product_id, count(*) AS purchase_count FROM purchase_history GROUP BY ALL
