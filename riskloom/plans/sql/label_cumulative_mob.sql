-- Overdue at any instalment up to month on book four, for loan keys that reached it.
WITH l AS (
  SELECT Customer_ID,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
    installment_num AS mob, overdue_amt
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
)
SELECT Customer_ID, loan_start_date,
  CAST(MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS INTEGER) AS label,
  '30dpd_by_4mob' AS label_def,
  CAST(loan_start_date + INTERVAL 4 MONTH AS DATE) AS snapshot_date
FROM l WHERE mob <= 4
GROUP BY Customer_ID, loan_start_date
HAVING MAX(CASE WHEN mob = 4 THEN 1 ELSE 0 END) = 1
