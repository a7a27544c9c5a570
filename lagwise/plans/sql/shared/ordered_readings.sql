-- The readings with their position, their series' length, and six finite-or-null values as a list.
SELECT row_id, series_id, ts, arrived_at,
    row_number() OVER (PARTITION BY series_id ORDER BY ts, row_id) - 1 AS row_index,
    count(*) OVER (PARTITION BY series_id) AS n_rows,
    [CASE WHEN isfinite(v) THEN v + 0.0 END FOR v IN [col_1, col_2, col_3, col_4, col_5, col_6]] AS vals
FROM readings
