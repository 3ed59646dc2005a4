-- Earliest and latest parsable date per dated raw column, and unparsable values.
WITH t AS (
  SELECT 'features_attributes' AS table_name, 'snapshot_date' AS "column", snapshot_date AS v FROM features_attributes
  UNION ALL SELECT 'features_financials', 'snapshot_date', snapshot_date FROM features_financials
  UNION ALL SELECT 'feature_clickstream', 'snapshot_date', snapshot_date FROM feature_clickstream
  UNION ALL SELECT 'lms_loan_daily', 'snapshot_date', snapshot_date FROM lms_loan_daily
  UNION ALL SELECT 'lms_loan_daily', 'loan_start_date', loan_start_date FROM lms_loan_daily
), p AS (
  SELECT table_name, "column", v,
    CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(v, '%Y-%m-%d') AS DATE) END AS d
  FROM t
)
SELECT table_name, "column", MIN(d) AS min_date, MAX(d) AS max_date,
  COUNT(*) FILTER (WHERE v IS NOT NULL AND d IS NULL) AS n_unparsed
FROM p GROUP BY table_name, "column"
