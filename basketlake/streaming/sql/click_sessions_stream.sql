-- The stretches of each session without a pause of more than 30 minutes.
-- uses: silver_clickstream
WITH pauses AS (
    SELECT
        *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id, session_id ORDER BY event_ts) AS us
    FROM silver_clickstream
), visits AS (
    SELECT *, count(*) FILTER (us > 1800e6) OVER (PARTITION BY user_id, session_id ORDER BY event_ts) AS visit
    FROM pauses
)
SELECT
    user_id, session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds, count(*) AS n_events
FROM visits
GROUP BY user_id, session_id, visit
