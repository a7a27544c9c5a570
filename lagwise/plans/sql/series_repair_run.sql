-- uses: ordered_readings
WITH kept AS (
    SELECT series_id, epoch_us(ts) AS moment, row_id, vals FROM ordered_readings
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY arrived_at DESC, row_id DESC) = 1),
gaps AS (SELECT *, moment - lag(moment) OVER (PARTITION BY series_id ORDER BY moment) AS gap FROM kept),
segments AS (
    SELECT *, 1 + count(*) FILTER (gap > 10 * step) OVER (PARTITION BY series_id ORDER BY moment) AS segment_no
    FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY series_id) AS step FROM gaps)),
spaced AS (
    SELECT series_id, moment, segment_no, row_id, vals FROM segments
    UNION ALL
    SELECT series_id, moment - gap + step * unnest(range(1, gap // step)), segment_no, NULL, NULL
    FROM segments WHERE gap <= 10 * step),
judged AS (
    SELECT *, coalesce(min(v) OVER own < max(v) OVER own AND abs(v - avg(v) OVER own) > 4 * stddev_samp(v) OVER own,
        false) AS is_outlier
    FROM (SELECT *, unnest(range(1, 7)) AS column_no, unnest(vals) AS v FROM spaced)
    WINDOW own AS (PARTITION BY series_id, column_no)),
bounded AS (
    SELECT *, last(known IGNORE NULLS) OVER (PARTITION BY series_id, segment_no, column_no ORDER BY moment) AS a,
        last(known IGNORE NULLS) OVER (PARTITION BY series_id, segment_no, column_no ORDER BY moment DESC) AS b
    FROM (SELECT *, CASE WHEN v IS NOT NULL AND NOT is_outlier THEN {t: moment, v: v} END AS known FROM judged)),
repaired AS (
    SELECT series_id, make_timestamp(moment) AS ts, segment_no, row_id,
        list(coalesce(known.v, a.v + (b.v - a.v) * (moment - a.t) / (b.t - a.t)) ORDER BY column_no) AS vals,
        count(*) FILTER (is_outlier)::INT AS n_outliers,
        count(*) FILTER (known IS NULL AND a IS NOT NULL AND b IS NOT NULL)::INT AS n_filled
    FROM bounded GROUP BY series_id, moment, segment_no, row_id)
SELECT series_id, ts, segment_no, row_id, vals[1] AS col_1, vals[2] AS col_2, vals[3] AS col_3, vals[4] AS col_4,
    vals[5] AS col_5, vals[6] AS col_6, n_outliers, n_filled
FROM repaired
