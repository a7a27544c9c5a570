-- uses: current_draws
WITH compared AS (
    SELECT *, lag(draw_date) OVER own AS previous_date,
        len(winning_numbers) > 0 AND winning_numbers IS NOT DISTINCT FROM lag(winning_numbers) OVER own
            AND special_numbers IS NOT DISTINCT FROM lag(special_numbers) OVER own AS stale
    FROM current_draws WINDOW own AS (PARTITION BY game ORDER BY draw_date))
SELECT game, draw_date, previous_date, original_date,
    row_number() OVER (PARTITION BY game, original_date ORDER BY draw_date)::INT AS repeat_no, winning_numbers
FROM (SELECT *, max(draw_date) FILTER (NOT stale) OVER (PARTITION BY game ORDER BY draw_date) AS original_date
    FROM compared)
WHERE stale
