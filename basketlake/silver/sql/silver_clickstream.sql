-- The first valid copy of each event.
-- uses: checked_clicks
SELECT
    event_id, user_id, session_id, event_type, product_id, event_ts, arrived_at,
    year(make_timestamp(epoch_us(event_ts)))::INT AS year,
    month(make_timestamp(epoch_us(event_ts)))::INT AS month,
    day(make_timestamp(epoch_us(event_ts)))::INT AS day
FROM checked_clicks
WHERE len(reasons) = 0
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, record_id) = 1
