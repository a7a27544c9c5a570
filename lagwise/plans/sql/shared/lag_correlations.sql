-- uses: cells, column_moments
-- The autocorrelation of each varying column up to lag 100.
WITH centred AS (
    SELECT series_id, column_name, row_index, cells.n_rows, coalesce(value - mean, 0) AS d, n * m2 AS squares
    FROM cells JOIN column_moments USING (series_id, column_name) WHERE lo < hi)
SELECT a.series_id, a.column_name, a.k::INT AS lag, sum(a.d * b.d) / any_value(a.squares) AS acf,
    1.96 / sqrt(any_value(a.n_rows)) AS conf_limit
FROM (SELECT *, unnest(range(0, least(100, n_rows // 4) + 1)) AS k FROM centred) a
JOIN centred b ON a.series_id = b.series_id AND a.column_name = b.column_name AND a.row_index + a.k = b.row_index
GROUP BY a.series_id, a.column_name, a.k
