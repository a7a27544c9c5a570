WITH moments AS (SELECT series_id, ts, count(*) AS copies FROM readings GROUP BY ALL),
steps AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_id ORDER BY ts)) / 1e6 AS step
    FROM moments)
SELECT series_id, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_repeated_ts, any_value(middle) AS median_step,
    max(step) AS longest_step, count(*) FILTER (step > 10 * middle) AS n_major_gaps, n_rows > 15 AS enough_rows
FROM (SELECT *, median(step) OVER (PARTITION BY series_id) AS middle FROM steps) GROUP BY series_id
