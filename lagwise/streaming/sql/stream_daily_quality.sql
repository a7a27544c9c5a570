-- uses: ordered_readings
SELECT series_id, ts::DATE AS reading_date, count(*) AS n_rows, sum(6 - list_count(vals))::BIGINT AS missing_cells,
    100.0::DOUBLE * missing_cells / (6 * count(*)) AS missing_pct, count(*) - count(DISTINCT ts) AS n_resent,
    count(*) FILTER (arrived_at > ts + INTERVAL 1 HOUR) AS n_late
FROM ordered_readings GROUP BY series_id, reading_date
