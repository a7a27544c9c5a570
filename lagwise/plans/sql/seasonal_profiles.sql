-- uses: cells, lag_correlations
WITH heights AS (
    SELECT *, acf - avg(acf) OVER (PARTITION BY series_id, column_name) AS height,
        count(*) OVER (PARTITION BY series_id, column_name) AS n_lags
    FROM lag_correlations WHERE lag > 0),
noise AS (
    SELECT series_id, column_name,
        (1 + 2 * coalesce(sum(height * height) FILTER (lowest > 0), 0)) * pow(min(conf_limit) / 1.96, 2) AS per_lag
    FROM (SELECT *, min(height) OVER (PARTITION BY series_id, column_name ORDER BY lag) AS lowest FROM heights)
    GROUP BY series_id, column_name),
scores AS (
    SELECT series_id, column_name, period::INT AS period,
        round((avg(acf) FILTER (lag % period = 0) - avg(acf))
            / sqrt(min(per_lag) * (1 - 1 / period) / count(*) FILTER (lag % period = 0)), 9) AS score
    FROM (SELECT *, unnest(range(2, n_lags + 1)) AS period FROM heights) JOIN noise USING (series_id, column_name)
    WHERE lag <= n_lags // period * period GROUP BY series_id, column_name, period),
periods AS (
    SELECT series_id, column_name, first(period ORDER BY score DESC, period) AS period
    FROM scores WHERE score > 3.719016485 GROUP BY ALL)
SELECT series_id, column_name, period, (row_index % period)::INT AS phase, count(*) AS n, avg(value) AS mean
FROM cells JOIN periods USING (series_id, column_name) WHERE value IS NOT NULL GROUP BY ALL
