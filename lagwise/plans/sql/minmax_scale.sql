-- uses: scaled_readings
SELECT row_id, series_id, vals[1] AS col_1, vals[2] AS col_2, vals[3] AS col_3, vals[4] AS col_4, vals[5] AS col_5,
    vals[6] AS col_6
FROM scaled_readings
