-- One row per feature row and feature, nulls included.
-- uses: reorder_rows
FROM (
    SELECT target_set, COLUMNS(* EXCLUDE (target_set, user_id, product_id, target_order_id, label))::DOUBLE
    FROM reorder_rows
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target_set))))
