-- The click records that are no valid events.
-- uses: checked_clicks
SELECT record_id, arrived_at, payload, reasons FROM checked_clicks WHERE len(reasons) > 0
