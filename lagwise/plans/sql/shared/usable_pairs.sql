SELECT DISTINCT run_id, target_no, step_no, scored_at, actual, predicted, actual - predicted AS e
FROM holdout_pairs WHERE isfinite(actual) AND isfinite(predicted)
