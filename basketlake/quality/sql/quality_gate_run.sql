-- One verdict per raw table and per silver join, for tables that have their declared schema.
-- uses: table_shapes, null_rate_gate, quarantine_by_reason, join_explosion_gate
WITH verdicts AS (
    SELECT
        'bronze_to_silver' AS stage,
        table_name AS subject,
        n_rows AS rows_in,
        (SELECT count(*) FROM quarantine_by_reason AS q WHERE q.table_name = t.table_name) AS rejected_rows,
        (
            SELECT coalesce(list('null_rate:' || column_name ORDER BY column_name), [])
            FROM null_rate_gate AS g
            WHERE g.table_name = t.table_name AND NOT passed
        ) AS failed_checks
    FROM table_shapes AS t
    UNION ALL
    SELECT 'silver_to_gold', join_name, rows_in, 0, CASE WHEN passed THEN [] ELSE ['row_explosion'] END
    FROM join_explosion_gate
    WHERE zone = 'silver'
)
SELECT *, len(failed_checks) = 0 AS passed FROM verdicts
