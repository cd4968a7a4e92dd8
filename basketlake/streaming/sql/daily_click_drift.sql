-- Each day's population stability index of event types against the first week.
-- uses: silver_clickstream
WITH events AS (
    SELECT make_date(year, month, day) AS event_date, event_type, event_id FROM silver_clickstream
), cells AS (
    SELECT
        event_date, event_type, count(event_id) AS n,
        CASE WHEN event_date < min(event_date) OVER () + 7 THEN n ELSE 0 END AS in_baseline
    FROM (
        SELECT DISTINCT
            event_date, unnest(['view', 'search', 'add_to_cart', 'remove_from_cart', 'purchase']) AS event_type
        FROM events
    ) LEFT JOIN events USING (event_date, event_type)
    GROUP BY event_date, event_type
), shares AS (
    SELECT
        event_date, n,
        greatest(sum(in_baseline) OVER (PARTITION BY event_type) / sum(in_baseline) OVER (), 1e-6) AS b,
        greatest(n / sum(n) OVER (PARTITION BY event_date), 1e-6) AS c
    FROM cells
)
SELECT event_date, sum(n)::BIGINT AS n_events, sum((c - b) * ln(c / b)) AS psi, psi > 0.2 AS drifted
FROM shares
GROUP BY event_date
