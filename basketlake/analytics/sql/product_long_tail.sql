-- Products ranked by purchases, with their cumulative share.
-- uses: silver_order_lines
SELECT
    product_id, purchases, row_number() OVER best_first AS rank,
    sum(purchases) OVER best_first / sum(purchases) OVER () AS cum_share
FROM (SELECT product_id, count(*) AS purchases FROM silver_order_lines WHERE line_set = 'prior' GROUP BY ALL)
WINDOW best_first AS (ORDER BY purchases DESC, product_id)
