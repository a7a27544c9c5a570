-- uses: ordered_readings
SELECT series_id, ts, row_id, vals[1] AS col_1, vals[2] AS col_2, vals[3] AS col_3, vals[4] AS col_4, vals[5] AS col_5,
    vals[6] AS col_6, count(*) OVER (PARTITION BY series_id, ts) AS n_versions
FROM ordered_readings QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY arrived_at DESC, row_id DESC) = 1
