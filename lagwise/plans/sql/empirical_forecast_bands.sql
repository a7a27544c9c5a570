-- uses: forecast_cells, usable_pairs
WITH ranked AS (SELECT run_id, target_no, list(abs(e) ORDER BY abs(e)) AS errors FROM usable_pairs GROUP BY ALL),
levelled AS (SELECT * REPLACE (coalesce(confidence_level, 0.95) AS confidence_level) FROM forecast_cells)
SELECT run_id, target_no, prediction, confidence_level,
    CASE WHEN confidence_level BETWEEN 0 AND 1
        THEN errors[ceil(confidence_level * (len(errors) + 1))::BIGINT] END AS margin_of_error,
    prediction - margin_of_error AS lower_bound, prediction + margin_of_error AS upper_bound
FROM levelled LEFT JOIN ranked USING (run_id, target_no)
