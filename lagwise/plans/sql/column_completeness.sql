-- uses: cells
SELECT series_id, column_name, count(*) AS n_rows, count(*) FILTER (present) AS n_present,
    n_rows - n_present AS n_missing, 100.0::DOUBLE * n_missing / n_rows AS missing_pct
FROM (SELECT series_id, column_name, value IS NOT NULL AS present FROM cells
    UNION ALL SELECT series_id, 'remark', remark IS NOT NULL FROM readings)
GROUP BY series_id, column_name
