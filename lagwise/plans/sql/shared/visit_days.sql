-- uses: valid_targets
SELECT * FROM (
    SELECT target_id, site_id, game, unnest(generate_series(first_day, start_day, INTERVAL 1 DAY))::DATE AS page_date
    FROM valid_targets)
WHERE dayname(page_date) IN ('Wednesday', 'Sunday')
