-- uses: _training
-- Rows of expired customers removed from each stored table and date.
, dated AS (
  SELECT 'features_attributes' AS table_name, Customer_ID, snapshot_date AS day FROM features_attributes
  UNION ALL SELECT 'features_financials', Customer_ID, snapshot_date FROM features_financials
  UNION ALL SELECT 'feature_clickstream', Customer_ID, snapshot_date FROM feature_clickstream
  UNION ALL SELECT 'lms_loan_daily', Customer_ID, snapshot_date FROM lms_loan_daily
  UNION ALL SELECT 'score_log', Customer_ID, snapshot_date FROM score_log
  UNION ALL SELECT 'candidate_scores', Customer_ID, snapshot_date FROM candidate_scores
  UNION ALL SELECT 'gold_feature_store', Customer_ID, CAST(snapshot_date AS VARCHAR) FROM feature_store
  UNION ALL SELECT 'gold_label_store', Customer_ID, CAST(snapshot_date AS VARCHAR) FROM lab
), stored AS (
  SELECT table_name, Customer_ID, CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
    THEN CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE) END AS snapshot_date FROM dated
), expired AS (
  SELECT Customer_ID FROM stored WHERE table_name = 'lms_loan_daily' AND Customer_ID IS NOT NULL
  GROUP BY Customer_ID HAVING MAX(snapshot_date) < DATE '2024-06-01'
)
SELECT table_name, snapshot_date, COUNT(e.Customer_ID) AS n_removed, COUNT(*) - COUNT(e.Customer_ID) AS n_kept
FROM stored s LEFT JOIN expired e ON e.Customer_ID = s.Customer_ID GROUP BY table_name, snapshot_date
