-- Each session from its first event to its last.
-- uses: silver_clickstream
SELECT
    user_id, session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds, count(*) AS n_events
FROM silver_clickstream
GROUP BY user_id, session_id
