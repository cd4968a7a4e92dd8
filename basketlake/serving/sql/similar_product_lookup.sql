-- The answer to each request for similar products.
-- uses: similar_products
SELECT
    request_id, product_id, coalesce(r.k, 10) AS k,
    (
        SELECT coalesce(list(other_id ORDER BY rank), [])
        FROM similar_products AS s
        WHERE s.product_id = r.product_id AND rank <= coalesce(r.k, 10)
    ) AS similar_ids
FROM api_requests AS r
WHERE route = 'similar'
