-- Earlier loans of each borrower as known on the day a new loan starts.
WITH led AS (
  SELECT loan_id, Customer_ID, installment_num, overdue_amt, balance,
    timezone('UTC', CAST(extract_ts AS TIMESTAMPTZ)) AS extracted,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS start_d,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snap_d
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), starts AS (SELECT DISTINCT Customer_ID, start_d AS s FROM led WHERE start_d IS NOT NULL),
known AS (
  SELECT starts.Customer_ID, s, loan_id, installment_num, extracted, overdue_amt, balance, snap_d
  FROM starts JOIN led ON led.Customer_ID = starts.Customer_ID AND start_d < s AND snap_d < s AND extracted < s
), loans AS (
  SELECT Customer_ID, s, loan_id, MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS overdue,
    MAX(CASE WHEN overdue_amt > 0 THEN snap_d END) AS last_overdue,
    COALESCE(arg_max(struct_pack(b := balance), struct_pack(i := installment_num, e := extracted)).b, 0) AS balance
  FROM known GROUP BY ALL
), totals AS (
  SELECT Customer_ID, s, COUNT(*) AS n_loans, SUM(overdue) AS n_overdue_loans, SUM(balance) AS open_balance,
    MAX(last_overdue) AS last_overdue
  FROM loans GROUP BY ALL
)
SELECT Customer_ID, s AS loan_start_date, COALESCE(n_loans, 0) AS n_loans,
  CAST(COALESCE(n_overdue_loans, 0) AS BIGINT) AS n_overdue_loans, COALESCE(open_balance, 0.0) AS open_balance, last_overdue
FROM starts LEFT JOIN totals USING (Customer_ID, s)
