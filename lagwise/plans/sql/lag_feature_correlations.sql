-- uses: cells
WITH strengths AS (
    SELECT t.series_id, t.column_name AS target_column, f.column_name AS source_column, t.k, count(*) AS n,
        round(corr(t.value, f.value), 9) AS r
    FROM (SELECT *, unnest(range(1, 16)) AS k FROM cells WHERE row_index >= 15 AND value IS NOT NULL) t
    JOIN cells f ON f.series_id = t.series_id AND f.row_index = t.row_index - t.k AND f.value IS NOT NULL
    GROUP BY ALL HAVING n >= 3 AND min(t.value) < max(t.value) AND min(f.value) < max(f.value))
SELECT series_id, target_column,
    row_number() OVER (PARTITION BY series_id, target_column ORDER BY abs(r) DESC, k,
        source_column)::INT AS feature_rank,
    source_column || '_lag_' || k AS feature_name, n, r
FROM strengths QUALIFY feature_rank <= 5
