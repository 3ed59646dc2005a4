-- Rows per parsed snapshot date of every raw source (unparsable text under a null date).
WITH t AS (
  SELECT 'features_attributes' AS table_name, snapshot_date FROM features_attributes
  UNION ALL SELECT 'features_financials', snapshot_date FROM features_financials
  UNION ALL SELECT 'feature_clickstream', snapshot_date FROM feature_clickstream
  UNION ALL SELECT 'lms_loan_daily', snapshot_date FROM lms_loan_daily
)
SELECT table_name,
  CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
  COUNT(*) AS n_rows
FROM t GROUP BY ALL ORDER BY table_name, snapshot_date NULLS LAST
