-- Rows, distinct rows (null equal to null), repeats and rows without a customer, per raw table.
SELECT 'features_attributes' AS table_name, (SELECT COUNT(*) FROM features_attributes) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM features_attributes)) AS n_distinct,
  (SELECT COUNT(*) FROM features_attributes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM features_attributes)) AS n_repeats,
  (SELECT COUNT(*) FROM features_attributes WHERE Customer_ID IS NULL) AS n_null_key
UNION ALL
SELECT 'features_financials', (SELECT COUNT(*) FROM features_financials),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM features_financials)),
  (SELECT COUNT(*) FROM features_financials) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM features_financials)),
  (SELECT COUNT(*) FROM features_financials WHERE Customer_ID IS NULL)
UNION ALL
SELECT 'feature_clickstream', (SELECT COUNT(*) FROM feature_clickstream),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feature_clickstream)),
  (SELECT COUNT(*) FROM feature_clickstream) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feature_clickstream)),
  (SELECT COUNT(*) FROM feature_clickstream WHERE Customer_ID IS NULL)
UNION ALL
SELECT 'lms_loan_daily', (SELECT COUNT(*) FROM lms_loan_daily),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lms_loan_daily)),
  (SELECT COUNT(*) FROM lms_loan_daily) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lms_loan_daily)),
  (SELECT COUNT(*) FROM lms_loan_daily WHERE Customer_ID IS NULL)
UNION ALL
SELECT 'score_log', (SELECT COUNT(*) FROM score_log),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM score_log)),
  (SELECT COUNT(*) FROM score_log) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM score_log)),
  (SELECT COUNT(*) FROM score_log WHERE Customer_ID IS NULL)
UNION ALL
SELECT 'model_metadata', (SELECT COUNT(*) FROM model_metadata),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM model_metadata)),
  (SELECT COUNT(*) FROM model_metadata) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM model_metadata)),
  CAST(NULL AS BIGINT)
