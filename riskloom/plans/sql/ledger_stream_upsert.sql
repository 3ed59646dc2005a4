-- Current ledger: the latest extract of every (loan_id, installment_num), dates parsed.
SELECT loan_id, Customer_ID,
  CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
  tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance,
  CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
  extract_ts
FROM lms_loan_daily
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id, installment_num ORDER BY extract_ts DESC) = 1
