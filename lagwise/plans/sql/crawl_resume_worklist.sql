-- uses: visit_days
WITH wanted AS (
    SELECT site_id, page_date, count(*) AS n_targets
    FROM visit_days v ANTI JOIN draws d ON d.game = v.game AND d.date_text = strftime(page_date, '%d-%m-%Y')
    GROUP BY ALL)
SELECT site_id, page_date, n_targets, count(fetch_id) AS n_attempts, max(fetched_at) AS last_attempt_at,
    first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_http_status
FROM wanted LEFT JOIN result_pages USING (site_id, page_date)
GROUP BY site_id, page_date, n_targets HAVING count(html) FILTER (http_status < 400) = 0
