-- Each product's ten most frequent companions, from all pairs in each basket.
-- uses: silver_order_lines
WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM silver_order_lines
    WHERE line_set = 'prior'
)
SELECT
    a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS rank,
    b.product_id AS other_id,
    count(*) AS n_together,
    count(*) / a.baskets AS confidence,
    count(*) / a.baskets / b.baskets * (SELECT count(DISTINCT order_id) FROM lines) AS lift
FROM lines AS a JOIN lines AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id, b.baskets
QUALIFY rank <= 10
