-- Rows landed for 2024-01-01 per raw source.
SELECT 'features_attributes' AS table_name, DATE '2024-01-01' AS snapshot_date, COUNT(*) AS row_count FROM features_attributes WHERE snapshot_date = '2024-01-01'
UNION ALL SELECT 'features_financials', DATE '2024-01-01', COUNT(*) FROM features_financials WHERE snapshot_date = '2024-01-01'
UNION ALL SELECT 'feature_clickstream', DATE '2024-01-01', COUNT(*) FROM feature_clickstream WHERE snapshot_date = '2024-01-01'
UNION ALL SELECT 'lms_loan_daily', DATE '2024-01-01', COUNT(*) FROM lms_loan_daily WHERE snapshot_date = '2024-01-01'
