-- uses: cells, column_moments
WITH counts AS (
    SELECT series_id, column_name,
        CASE WHEN lo = hi THEN 25 ELSE least(49, floor(50 * (value - lo) / (hi - lo))) END::INT AS bin,
        count(*) AS n_values
    FROM cells JOIN column_moments USING (series_id, column_name) WHERE value IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT *, lo - 0.5 * (lo = hi)::INT AS low, hi + 0.5 * (lo = hi)::INT AS high, unnest(range(50))::INT AS bin
    FROM column_moments WHERE n > 0)
SELECT series_id, column_name, bin, low + bin * (high - low) / 50 AS bin_start,
    low + (bin + 1) * (high - low) / 50 AS bin_end,
    coalesce(n_values, 0) AS n_values, mean, q50 AS median
FROM bins LEFT JOIN counts USING (series_id, column_name, bin)
