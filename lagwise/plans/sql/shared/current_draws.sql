-- The latest save of each game and real date.
SELECT * REPLACE (coalesce(winning_numbers, []) AS winning_numbers, coalesce(special_numbers, []) AS special_numbers),
    try_strptime(date_text, '%d-%m-%Y')::DATE AS draw_date
FROM draws
WHERE game IS NOT NULL AND strftime(draw_date, '%d-%m-%Y') = date_text AND year(draw_date) > 0
QUALIFY row_number() OVER (PARTITION BY game, draw_date ORDER BY saved_at DESC, record_id DESC) = 1
