-- Ever overdue in any cleaned ledger row, per loan key.
SELECT Customer_ID,
  CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
  CAST(MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS INTEGER) AS default_flag
FROM lms_loan_daily
WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
  AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
