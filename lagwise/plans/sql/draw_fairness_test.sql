-- uses: current_draws
WITH sound AS (
    SELECT game, len(winning_numbers) AS size,
        list_distinct([text::INT FOR text IN winning_numbers IF regexp_full_match(text, '[0-9]{1,9}')]) AS balls
    FROM current_draws
    QUALIFY winning_numbers IS DISTINCT FROM lag(winning_numbers) OVER (PARTITION BY game ORDER BY draw_date)),
usual AS (
    SELECT game, size FROM sound WHERE size > 0 AND size = len(balls) GROUP BY game, size
    QUALIFY row_number() OVER (PARTITION BY game ORDER BY count(*) DESC, size) = 1),
drawn AS (SELECT game, size, unnest(balls) AS ball FROM sound JOIN usual USING (game, size) WHERE size = len(balls)),
possible AS (SELECT game, size, unnest(range(least(min(ball), 1), max(ball) + 1)) AS ball FROM drawn GROUP BY game, size),
counts AS (
    SELECT game, size, count(drawn.ball) AS seen, avg(count(drawn.ball)) OVER (PARTITION BY game) AS expected
    FROM possible LEFT JOIN drawn USING (game, size, ball) GROUP BY game, size, possible.ball),
tests AS (
    SELECT game, sum(seen)::BIGINT AS n_balls, count(*) AS n_numbers, count(*) FILTER (seen = 0) AS n_never_drawn,
        sum(pow(seen - expected, 2) / expected) * (n_numbers - 1) / nullif(n_numbers - size, 0) AS chi_square,
        CASE WHEN n_numbers > 1 AND min(expected) >= 5 THEN n_numbers - 1 END AS freedom
    FROM counts GROUP BY game, size)
SELECT * EXCLUDE (freedom), (cbrt(chi_square / freedom) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom)) AS z_score,
    z_score <= 1.645 AS looks_fair
FROM tests
