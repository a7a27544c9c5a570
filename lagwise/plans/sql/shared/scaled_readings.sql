-- uses: cells, column_moments
SELECT row_id, series_id, ts, row_index, cells.n_rows, in_training,
    list((value - lo) / CASE WHEN hi > lo THEN hi - lo ELSE 1 END ORDER BY column_no) AS vals
FROM cells JOIN column_moments USING (series_id, column_name) GROUP BY ALL
