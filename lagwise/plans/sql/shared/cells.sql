-- uses: ordered_readings
-- One row per reading and column; in_training marks the rows before the hold-out.
SELECT *, 'col_' || column_no AS column_name, vals[column_no] AS value,
    row_index < 15 + floor(0.9::DOUBLE * greatest(n_rows - 15, 0)) AS in_training
FROM (SELECT *, unnest(range(1, 7)) AS column_no FROM ordered_readings)
