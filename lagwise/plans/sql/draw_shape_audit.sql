-- uses: current_draws
WITH shaped AS (
    SELECT *, len(winning_numbers)::INT AS w, len(special_numbers)::INT AS s,
        count(*) OVER (PARTITION BY game, w, s) AS alike,
        winning_numbers || [b.value FOR b IN special_numbers] AS balls
    FROM current_draws)
SELECT game, count(*) AS n_draws, max(w) AS max_winning, max(s) AS max_special,
    first(w ORDER BY alike DESC, w, s) AS usual_winning, first(s ORDER BY alike DESC, w, s) AS usual_special,
    count(*) - max(alike) AS n_irregular,
    count(*) FILTER (len([b FOR b IN balls IF regexp_full_match(b, '[0-9]{1,9}')]) < w + s) AS n_bad_balls,
    count(*) FILTER (list_unique(winning_numbers) < list_count(winning_numbers)) AS n_repeated_balls,
    count(*) FILTER (day_of_week IS DISTINCT FROM dayname(draw_date)) AS n_wrong_weekday,
    count(*) FILTER (dayname(draw_date) NOT IN ('Wednesday', 'Sunday')) AS n_off_day
FROM shaped GROUP BY game
