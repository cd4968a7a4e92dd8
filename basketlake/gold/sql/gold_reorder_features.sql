-- The feature rows of each user's train order.
-- uses: reorder_rows
SELECT * EXCLUDE (target_set) FROM reorder_rows WHERE target_set = 'train'
