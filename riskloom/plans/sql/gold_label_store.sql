-- Month-four labels: per snapshot, loans at least four months old, largest overdue flag of rows with mob <= 4.
WITH l AS (
  SELECT Customer_ID,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date,
    installment_num AS mob, CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END AS dpd_flag
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
)
SELECT Customer_ID, loan_start_date, CAST(MAX(dpd_flag) AS INTEGER) AS label, '30dpd_4mob' AS label_def, snapshot_date
FROM l
WHERE snapshot_date IS NOT NULL AND mob <= 4 AND loan_start_date + INTERVAL 4 MONTH <= snapshot_date
GROUP BY Customer_ID, loan_start_date, snapshot_date
