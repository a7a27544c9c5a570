-- uses: usable_pairs
WITH runs AS (
    SELECT run_id, target_no, count(*) AS n, avg(e) AS centre, list(e ORDER BY step_no) AS errors
    FROM usable_pairs GROUP BY ALL HAVING max(e) - min(e) >= 1e-9)
SELECT run_id, target_no, k::INT AS lag, n, list_dot_product(d[1:n - k], d[k + 1:n]) / list_dot_product(d, d) AS acf,
    abs(acf) > 1.96 / sqrt(n) AS significant
FROM (SELECT *, [e - centre FOR e IN errors] AS d, unnest(range(1, least(50, n // 4) + 1)) AS k FROM runs)
