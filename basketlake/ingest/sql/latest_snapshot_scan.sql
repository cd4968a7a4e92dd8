-- The newest product snapshot, with the size of all snapshots.
SELECT run_date, * EXCLUDE (run_date), count(*) OVER () AS n_stored
FROM products
QUALIFY run_date = max(run_date) OVER ()
