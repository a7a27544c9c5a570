-- uses: ordered_readings
SELECT row_id, series_id, row_index, n_rows - row_index - 1 AS rows_after FROM ordered_readings
