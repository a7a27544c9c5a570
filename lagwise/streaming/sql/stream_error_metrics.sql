-- uses: usable_pairs
SELECT run_id, target_no, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS n, sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae, avg(e) AS mean_error, max(abs(e)) AS max_error
FROM usable_pairs GROUP BY ALL
