-- uses: cells
SELECT row_id, series_id, v[1] AS col_1, v[2] AS col_2, v[3] AS col_3, v[4] AS col_4, v[5] AS col_5, v[6] AS col_6,
    n_filled
FROM (
    SELECT row_id, series_id, list(filled ORDER BY column_no) AS v, (count(filled) - count(value))::INT AS n_filled
    FROM (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id, column_no ORDER BY row_index) AS filled
        FROM cells)
    GROUP BY ALL)
