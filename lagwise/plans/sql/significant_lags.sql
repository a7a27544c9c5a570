-- uses: lag_correlations
SELECT series_id, column_name, lag, acf,
    row_number() OVER (PARTITION BY series_id, column_name ORDER BY round(abs(acf), 9) DESC, lag)::INT AS strength_rank
FROM lag_correlations WHERE lag > 0 AND abs(acf) > conf_limit
