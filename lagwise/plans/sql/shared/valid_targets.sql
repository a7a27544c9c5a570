SELECT *, try_strptime(start_date, '%d-%m-%Y')::DATE AS start_day,
    make_date(coalesce(end_year, 2006), 1, 1) AS first_day
FROM crawl_targets WHERE strftime(start_day, '%d-%m-%Y') = start_date AND year(start_day) > 0
