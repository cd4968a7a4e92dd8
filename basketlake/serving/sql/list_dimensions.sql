-- Aisles and departments by rising id.
-- uses: current_labels
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY id))::INT AS position FROM current_labels
