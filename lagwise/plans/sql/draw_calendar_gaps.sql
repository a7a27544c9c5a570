-- uses: current_draws
WITH covered AS (
    SELECT game, draw_date, lag(draw_date) OVER (PARTITION BY game ORDER BY draw_date) AS previous
    FROM current_draws WHERE dayname(draw_date) IN ('Wednesday', 'Sunday'))
SELECT game, min(missed) AS gap_start, max(missed) AS gap_end, count(*)::INT AS missed_days,
    count(*) >= 12 AS would_stop_crawl
FROM (SELECT *, unnest(range(previous + 1, draw_date, INTERVAL 1 DAY))::DATE AS missed FROM covered)
WHERE dayname(missed) IN ('Wednesday', 'Sunday') GROUP BY game, draw_date
