-- Each catalog extract's counts and verdict.
-- uses: usable_responses, catalog_records
WITH pages AS (
    SELECT
        r.extract_id, r.run_date, r.endpoint, count(*) AS n_responses, count(u.page) AS n_pages,
        coalesce(sum(len(u.records)), 0)::BIGINT AS n_records, arg_max(u.total, u.page) AS total,
        min(u.page) AS first_page, max(u.page) AS last_page
    FROM catalog_responses AS r
    LEFT JOIN usable_responses AS u ON u.response_id = r.response_id AND u.taken
    WHERE r.endpoint IN ('products', 'aisles', 'departments')
    GROUP BY ALL
), ids AS (
    SELECT extract_id, run_date, endpoint, count(DISTINCT id) AS n_ids FROM catalog_records WHERE taken GROUP BY ALL
)
SELECT
    extract_id, run_date, endpoint, n_responses, n_pages, n_records, coalesce(n_ids, 0) AS n_distinct_ids, total,
    CASE
        WHEN n_pages = 0 THEN 'no_data'
        WHEN first_page <> 1 OR last_page <> n_pages THEN 'missing_pages'
        WHEN n_records < total THEN 'short'
        ELSE 'complete'
    END AS status
FROM pages LEFT JOIN ids USING (extract_id, run_date, endpoint)
