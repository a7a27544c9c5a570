WITH layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        regexp_matches(column_type, 'INT(EGER)?$|^FLOAT|^DOUBLE|^DECIMAL') AS is_numeric
    FROM (DESCRIBE lineitem)),
texts AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))),
typed AS (
    SELECT *, CASE WHEN is_numeric AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS v
    FROM texts JOIN layout USING (column_name))
SELECT column_name, column_no, is_numeric, count(*) AS n_rows,
    CASE WHEN is_numeric THEN count(v) ELSE count(text) END AS n_present,
    100.0::DOUBLE * (n_rows - n_present) / n_rows AS missing_pct, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value
FROM typed GROUP BY column_name, column_no, is_numeric
