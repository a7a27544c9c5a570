-- uses: current_draws
WITH sized AS (
    SELECT *, range(1, 1 + max(len(winning_numbers)) OVER own) AS w,
        range(1, 1 + max(len(special_numbers)) OVER own) AS s
    FROM current_draws WINDOW own AS (PARTITION BY game))
SELECT game, draw_date,
    array_to_string(['date', 'day_of_week', 'game'] || ['winning_' || i FOR i IN w] || ['special_' || i FOR i IN s],
        ',')
        AS csv_header,
    array_to_string([
        CASE WHEN regexp_matches(f, '[,"\r\n]') THEN '"' || replace(f, '"', '""') || '"' ELSE coalesce(f, '') END
        FOR f IN [date_text, day_of_week, game] || [winning_numbers[i] FOR i IN w]
            || [special_numbers[i].value FOR i IN s]
    ], ',') AS csv_line
FROM sized
