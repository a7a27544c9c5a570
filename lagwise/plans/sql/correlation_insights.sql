-- uses: correlations
WITH strong AS (
    SELECT series_id, column_a, column_b, round(r, 9) AS strength FROM correlations
    WHERE column_a < column_b AND abs(strength) >= 0.5)
SELECT series_id,
    count(strength) OVER (PARTITION BY series_id ORDER BY abs(strength) DESC, column_a, column_b)::INT AS pair_rank,
    column_a, column_b, strength AS r,
    CASE WHEN strength > 0 THEN 'positive' WHEN strength < 0 THEN 'negative' ELSE 'independent' END AS verdict
FROM (SELECT DISTINCT series_id FROM readings) LEFT JOIN strong USING (series_id)
