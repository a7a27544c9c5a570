-- uses: usable_pairs
SELECT run_id, target_no,
    CASE WHEN hi > lo THEN least(49, floor(50 * (actual - lo) / (hi - lo))) ELSE 0 END::INT AS actual_bin,
    CASE WHEN hi > lo THEN least(49, floor(50 * (predicted - lo) / (hi - lo))) ELSE 0 END::INT AS predicted_bin,
    count(*) AS n_pairs, lo AS axis_min, hi AS axis_max
FROM (
    SELECT *, min(least(actual, predicted)) OVER own AS lo, max(greatest(actual, predicted)) OVER own AS hi
    FROM usable_pairs WINDOW own AS (PARTITION BY run_id, target_no))
GROUP BY ALL
