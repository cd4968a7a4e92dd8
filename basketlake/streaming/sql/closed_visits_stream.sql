-- The closed and open visits of the punctual events, and the visits of all events that hold a late one.
-- uses: silver_clickstream
WITH events AS (
    SELECT user_id, session_id, event_ts, epoch_us(arrived_at) - epoch_us(event_ts) > 3600e6 AS is_late
    FROM silver_clickstream
), pauses AS (
    SELECT
        *,
        epoch_us(event_ts)
            - lag(epoch_us(event_ts)) OVER (PARTITION BY with_late, user_id, session_id ORDER BY event_ts) AS us
    FROM (SELECT *, true AS with_late FROM events UNION ALL SELECT *, false FROM events WHERE NOT is_late)
), numbered AS (
    SELECT
        *, count(*) FILTER (us > 1800e6) OVER (PARTITION BY with_late, user_id, session_id ORDER BY event_ts) AS visit
    FROM pauses
), visits AS (
    SELECT
        with_late, user_id, session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
        count(*) AS n_events, count(*) FILTER (is_late) AS n_late
    FROM numbered
    GROUP BY with_late, user_id, session_id, visit
)
SELECT
    user_id, session_id,
    CASE
        WHEN with_late THEN 'corrected'
        WHEN (SELECT max(epoch_us(arrived_at)) FROM clickstream) - epoch_us(session_end) > 5400e6 THEN 'closed'
        ELSE 'open'
    END AS status,
    session_start, session_end, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
    n_events, n_late
FROM visits
WHERE NOT with_late OR n_late > 0
