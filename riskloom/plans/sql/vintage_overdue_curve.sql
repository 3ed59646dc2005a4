-- Arrears share of each origination month's loans by month on book (latest extract per loan and mob).
WITH l AS (
  SELECT loan_id, installment_num AS mob, extract_ts, overdue_amt,
    CAST(date_trunc('month', CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS loan_start_month
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), s AS (
  SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id, mob ORDER BY extract_ts DESC) = 1
)
SELECT loan_start_month, mob, COUNT(DISTINCT loan_id) AS n_loans,
  COUNT(DISTINCT CASE WHEN overdue_amt > 0 THEN loan_id END) AS n_overdue,
  COUNT(DISTINCT CASE WHEN overdue_amt > 0 THEN loan_id END) / COUNT(DISTINCT loan_id) AS overdue_rate,
  SUM(overdue_amt) AS overdue_balance
FROM s GROUP BY loan_start_month, mob
