-- uses: cells
WITH islands AS (
    SELECT *, row_index - row_number() OVER (PARTITION BY series_id, column_name, value ORDER BY row_index) AS island
    FROM cells WHERE value IS NOT NULL)
SELECT series_id, column_name, min(row_index) AS first_index, max(row_index) AS last_index, count(*) AS n_rows, value
FROM islands GROUP BY series_id, column_name, value, island HAVING count(*) >= 5
