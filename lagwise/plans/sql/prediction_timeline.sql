WITH latest AS (
    SELECT DISTINCT run_id, target_no, step_no, CASE WHEN isfinite(actual) THEN actual END AS truth,
        CASE WHEN isfinite(predicted) THEN predicted END AS guess
    FROM holdout_pairs QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY step_no DESC) <= 100)
SELECT run_id, target_no, step_no, (dense_rank() OVER (PARTITION BY run_id ORDER BY step_no) - 1)::INT AS time_step,
    truth AS actual, guess AS predicted, truth - guess AS gap
FROM latest
