-- The feature rows of each user's last prior order.
-- uses: reorder_rows
SELECT * EXCLUDE (target_set) FROM reorder_rows WHERE target_set = 'prior'
