-- Typed ledger with months on book, overdue flag and month-floored dates.
WITH src AS (
  SELECT *,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS start_d,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snap_d
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
)
SELECT loan_id, Customer_ID, start_d AS loan_start_date, tenure, installment_num, loan_amt, due_amt,
  paid_amt, overdue_amt, balance, snap_d AS snapshot_date, extract_ts, installment_num AS mob,
  CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END AS dpd_flag,
  CAST(date_trunc('month', start_d) AS DATE) AS loan_start_month,
  CAST(date_trunc('month', snap_d) AS DATE) AS snapshot_month
FROM src
