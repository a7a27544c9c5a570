-- uses: cells
SELECT row_id, column_name, series_id, row_index,
    CASE WHEN list_count(frame) = 50 THEN list_avg(frame) END AS rolling_mean,
    CASE WHEN list_count(frame) = 50 THEN list_stddev_samp(frame) END AS rolling_std,
    rolling_mean - rolling_std AS band_low, rolling_mean + rolling_std AS band_high
FROM (SELECT *, list(value) OVER (PARTITION BY series_id, column_name ORDER BY row_index ROWS 49 PRECEDING) AS frame
    FROM cells)
