-- The records of the complete catalog extracts.
-- uses: catalog_records, extract_completeness
SELECT extract_id, run_date, endpoint, page, position, id, name, aisle_id, department_id
FROM catalog_records JOIN extract_completeness USING (extract_id, run_date, endpoint)
WHERE taken AND status = 'complete'
