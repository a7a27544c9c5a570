-- uses: cells
WITH bounded AS (
    SELECT *, last_value(value IGNORE NULLS) OVER earlier AS a, last_value(value IGNORE NULLS) OVER later AS b,
        max(row_index) FILTER (value IS NOT NULL) OVER earlier AS i,
        min(row_index) FILTER (value IS NOT NULL) OVER later AS j
    FROM cells
    WINDOW earlier AS (PARTITION BY series_id, column_no ORDER BY row_index),
        later AS (PARTITION BY series_id, column_no ORDER BY row_index DESC))
SELECT row_id, column_name, series_id, row_index, a + (b - a) * (row_index - i) / (j - i) AS filled_value,
    coalesce(j, n_rows) - coalesce(i, -1) - 1 AS gap_length
FROM bounded WHERE value IS NULL
