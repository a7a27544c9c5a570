-- uses: cells
SELECT row_id, column_name, series_id, value, count(*) OVER history AS n_history,
    favg(value) OVER history AS history_mean,
    stddev_samp(value) OVER history AS history_std
FROM cells WHERE value IS NOT NULL
WINDOW history AS (
    PARTITION BY series_id, column_name ORDER BY arrived_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 15 AND min(value) OVER history < max(value) OVER history
    AND abs(value - history_mean) > 4 * history_std
