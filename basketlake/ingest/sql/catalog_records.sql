-- Every record of every usable answer, with null for the fields that are missing or mistyped.
-- uses: usable_responses
WITH listed AS (
    SELECT * EXCLUDE (records), unnest(records) AS item, generate_subscripts(records, 1)::INT AS position
    FROM usable_responses
), typed AS (
    SELECT
        *,
        list_transform(
            json_extract_string(item, ['$.product_id', '$.aisle_id', '$.department_id']),
            lambda id: try_cast(regexp_extract(id, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
        ) AS ids,
        list_transform(
            json_extract(item, ['$.product_name', '$.aisle', '$.department']),
            lambda name: CASE WHEN json_type(name) = 'VARCHAR' THEN name ->> '$' END
        ) AS names,
        list_position(['products', 'aisles', 'departments'], endpoint) AS own
    FROM listed
)
SELECT
    response_id, extract_id, run_date, endpoint, page, taken, position, ids[own] AS id, names[own] AS name,
    CASE WHEN own = 1 THEN ids[2] END AS aisle_id, CASE WHEN own = 1 THEN ids[3] END AS department_id
FROM typed
