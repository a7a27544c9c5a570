-- uses: cells
-- Every ordered pair of columns in every reading; x and y are null unless both are present.
SELECT a.series_id, a.row_id, a.column_name AS column_a, b.column_name AS column_b,
    CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y
FROM cells a JOIN cells b USING (row_id)
