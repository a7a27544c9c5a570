-- uses: current_draws
WITH balls AS (
    SELECT game, draw_date, 'winning' AS kind, unnest(winning_numbers) AS text FROM current_draws
    UNION ALL
    SELECT game, draw_date, b.type, b.value FROM (SELECT *, unnest(special_numbers) AS b FROM current_draws)
    WHERE b.type IN ('special1', 'special2')),
counts AS (
    SELECT game, kind, text::INT AS ball, count(*) AS n_times, max(draw_date) AS last_date
    FROM balls WHERE regexp_full_match(text, '[0-9]{1,9}') GROUP BY ALL)
SELECT game, kind, ball, n_times, n_times / sum(n_times) OVER (PARTITION BY game, kind) AS share, last_date,
    (SELECT count(*) FROM current_draws d WHERE d.game = counts.game AND d.draw_date > last_date) AS draws_since
FROM counts
