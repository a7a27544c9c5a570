-- uses: cell_pairs
SELECT series_id, column_a, column_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM cell_pairs GROUP BY ALL
