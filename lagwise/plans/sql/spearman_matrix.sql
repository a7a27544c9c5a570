-- uses: cell_pairs
SELECT series_id, column_a, column_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) FILTER (x IS NOT NULL) END AS rho
FROM (
    SELECT *,
        rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS x_rank,
        rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS y_rank
    FROM cell_pairs WHERE column_a < column_b WINDOW pair AS (PARTITION BY series_id, column_a, column_b))
GROUP BY ALL
