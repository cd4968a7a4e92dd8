-- The catalog service's usable answers, and whether each is the one taken for its page.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM catalog_responses
    WHERE status = 200 AND endpoint IN ('products', 'aisles', 'departments')
)
SELECT
    response_id, extract_id, run_date, endpoint, page,
    try_cast(doc ->> '$.total' AS BIGINT) AS total,
    CASE WHEN endpoint = 'products' THEN json_extract(doc, '$.items[*]') ELSE json_extract(doc, '$[*]') END AS records,
    response_id = max(response_id) OVER (PARTITION BY extract_id, run_date, endpoint, page) AS taken
FROM documents
WHERE CASE WHEN endpoint = 'products'
    THEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.items') = 'ARRAY'
    ELSE json_type(doc) = 'ARRAY' END
