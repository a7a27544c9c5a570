-- uses: visit_days
SELECT target_id, page_date, site_id,
    row_number() OVER (PARTITION BY target_id ORDER BY page_date DESC)::INT AS visit_no,
    strftime(page_date, '%d-%m-%Y') AS date_text, dayname(page_date) AS day_of_week
FROM visit_days
