-- uses: cells
WITH RECURSIVE trimmed AS (
    SELECT series_id, column_name, 0 AS passes, count(*) AS n, list(value) AS kept
    FROM cells WHERE value IS NOT NULL GROUP BY series_id, column_name
    UNION ALL
    SELECT series_id, column_name, passes + 1, n, [v FOR v IN kept IF abs(v - centre) <= reach] AS staying
    FROM (SELECT *, list_avg(kept) AS centre, 4 * list_stddev_samp(kept) AS reach FROM trimmed)
    WHERE list_min(kept) < list_max(kept) AND len(staying) < len(kept))
SELECT series_id, column_name, passes AS rounds, n - len(kept) AS n_removed, len(kept) AS n_kept,
    list_avg(kept) AS mean,
    list_stddev_samp(kept) AS std, list_min(kept) AS min_value, list_max(kept) AS max_value
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY series_id, column_name)
