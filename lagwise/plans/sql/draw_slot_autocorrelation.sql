-- uses: current_draws
WITH slots AS (
    SELECT game, slot, count(*) AS n, avg(text::DOUBLE) AS centre, list(text::DOUBLE ORDER BY draw_date) AS balls
    FROM (SELECT *, unnest(winning_numbers) AS text, generate_subscripts(winning_numbers, 1)::INT AS slot
        FROM current_draws)
    WHERE regexp_full_match(text, '[0-9]{1,9}') GROUP BY ALL HAVING count(DISTINCT text::INT) > 1)
SELECT game, slot, k::INT AS lag, n, list_dot_product(d[1:n - k], d[k + 1:n]) / list_dot_product(d, d) AS acf,
    abs(acf) > 1.96 / sqrt(n) AS significant
FROM (SELECT *, [b - centre FOR b IN balls] AS d, unnest(range(1, least(50, n // 4) + 1)) AS k FROM slots)
