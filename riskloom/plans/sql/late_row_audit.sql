-- Rows extracted more than seven days after their snapshot date, per table and month.
WITH t AS (
  SELECT 'lms_loan_daily' AS table_name, snapshot_date, extract_ts FROM lms_loan_daily
  UNION ALL SELECT 'feature_clickstream', snapshot_date, extract_ts FROM feature_clickstream
), p AS (
  SELECT table_name, CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS d, extract_ts
  FROM t WHERE regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
)
SELECT table_name, d AS snapshot_date, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE extract_ts > timezone('UTC', CAST(d + 7 AS TIMESTAMP))) AS n_late,
  MAX(extract_ts) AS last_extract,
  COUNT(*) FILTER (WHERE extract_ts > timezone('UTC', CAST(d + 7 AS TIMESTAMP))) > 0 AS needs_rerun
FROM p WHERE d IS NOT NULL GROUP BY table_name, d
