-- The answer to each request for a page of products.
-- uses: silver_products
WITH listings AS (
    SELECT
        request_id, coalesce(page, 1) AS page, coalesce(page_size, 500) AS page_size,
        (
            SELECT coalesce(list(p.product_id ORDER BY p.product_id), [])
            FROM silver_products AS p
            WHERE (r.department_id IS NULL OR p.department_id = r.department_id)
                AND (r.aisle_id IS NULL OR p.aisle_id = r.aisle_id)
        ) AS ids
    FROM api_requests AS r
    WHERE route = 'listing'
)
SELECT
    request_id, page, page_size, page >= 1 AND page_size BETWEEN 1 AND 1000 AS valid,
    CASE WHEN valid THEN len(ids) END AS total,
    CASE WHEN valid THEN ids[(page::BIGINT - 1) * page_size + 1 : page::BIGINT * page_size] END AS product_ids
FROM listings
