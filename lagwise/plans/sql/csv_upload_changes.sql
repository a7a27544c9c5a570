WITH uploads AS (
    SELECT file_id, file_path, coalesce(body, '') AS text,
        lag(file_id) OVER own AS previous_file_id, lag(coalesce(body, '')) OVER own AS previous_text
    FROM csv_files WINDOW own AS (PARTITION BY file_path ORDER BY uploaded_at, file_id))
SELECT file_id, file_path, previous_file_id,
    CASE WHEN previous_file_id IS NULL THEN 'first' WHEN text = previous_text THEN 'unchanged'
        WHEN starts_with(text, previous_text)
            AND (regexp_matches(previous_text, '(^|\n)$') OR regexp_matches(text[length(previous_text) + 1:], '^\r?\n'))
            AND NOT regexp_matches(regexp_replace(previous_text, '(^|[,\n])"([^"]|"")*"', '\1x', 'g'), '(^|[,\n])"')
            THEN 'appended'
        ELSE 'rewritten' END AS change
FROM uploads
