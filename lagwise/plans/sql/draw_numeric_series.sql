-- uses: current_draws
WITH numbered AS (
    SELECT *, [
        CASE WHEN regexp_full_match(ball, '[0-9]{1,9}') THEN ball::INT END
        FOR ball IN [winning_numbers[i] FOR i IN range(1, 7)] || [
            [b.value FOR b IN special_numbers IF b.type = 'special1'][1],
            [b.value FOR b IN special_numbers IF b.type = 'special2'][1]]
    ] AS v
    FROM current_draws)
SELECT game, draw_date, row_number() OVER (PARTITION BY game ORDER BY draw_date) - 1 AS row_index,
    v[1] AS winning_1, v[2] AS winning_2, v[3] AS winning_3, v[4] AS winning_4, v[5] AS winning_5, v[6] AS winning_6,
    len(winning_numbers)::INT AS n_winning, v[7] AS special1, v[8] AS special2
FROM numbered
