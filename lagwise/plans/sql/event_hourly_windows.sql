WITH sums AS (
    SELECT date_trunc('hour', ts) AS hour_start, kind, sum(CASE WHEN event_type = kind THEN value ELSE 0 END) AS total
    FROM (SELECT *, unnest(['click', 'error', 'purchase', 'signup', 'view']) AS kind FROM events)
    WHERE ts IS NOT NULL AND isfinite(value) AND event_type IN ('click', 'error', 'purchase', 'signup', 'view')
    GROUP BY ALL),
hours AS (
    SELECT hour_start, list((total - lo) / CASE WHEN hi > lo THEN hi - lo ELSE 1 END ORDER BY kind) AS targets
    FROM sums JOIN (SELECT kind, min(total) AS lo, max(total) AS hi FROM sums GROUP BY kind) USING (kind)
    GROUP BY hour_start)
SELECT hour_start, row_number() OVER (ORDER BY hour_start) - 1 AS row_index,
    CASE WHEN row_index - 15 < floor(0.9::DOUBLE * (count(*) OVER () - 15)) THEN 'train' ELSE 'test' END AS split,
    flatten(list(targets) OVER (ORDER BY hour_start ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)) AS features, targets
FROM hours QUALIFY row_index >= 15
