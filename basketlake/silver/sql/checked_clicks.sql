-- Each distinct click record with its typed fields and the reasons for which it is invalid.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM clickstream
), fields AS (
    SELECT
        record_id, arrived_at, payload, doc,
        CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN nullif(doc ->> '$.event_id', '') END AS event_id,
        CASE WHEN regexp_full_match(doc ->> '$.user_id', '-?\d+')
            THEN try_cast(doc ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN nullif(doc ->> '$.session_id', '') END AS session_id,
        CASE WHEN (doc ->> '$.event_type') IN ('view', 'search', 'add_to_cart', 'remove_from_cart', 'purchase')
            THEN doc ->> '$.event_type' END AS event_type,
        CASE WHEN regexp_full_match(doc ->> '$.product_id', '-?\d+')
            THEN try_cast(doc ->> '$.product_id' AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(
                doc ->> '$.event_ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
            THEN try_cast(doc ->> '$.event_ts' AS TIMESTAMPTZ) END AS event_ts
    FROM documents
)
SELECT
    * EXCLUDE (doc),
    CASE WHEN json_type(doc) = 'OBJECT' THEN list_filter([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN session_id IS NULL THEN 'session_id' END,
        CASE WHEN event_type IS NULL THEN 'event_type' END,
        CASE WHEN product_id IS NULL AND (doc ->> '$.product_id') IS NOT NULL THEN 'product_id' END,
        CASE WHEN event_ts IS NULL THEN 'event_ts' END
    ], lambda reason: reason IS NOT NULL) ELSE ['malformed'] END AS reasons
FROM fields
