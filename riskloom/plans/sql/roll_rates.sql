-- Moves of loans between arrears states from one instalment to the next.
WITH latest AS (
  SELECT * FROM lms_loan_daily
  QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id, installment_num ORDER BY extract_ts DESC) = 1
), states AS (
  SELECT loan_id, installment_num AS n, loan_start_date,
    CASE WHEN overdue_amt IS NULL OR overdue_amt <= 0 THEN 0
         WHEN due_amt IS NULL OR due_amt <= 0 THEN 1
         ELSE greatest(1, least(3, round(overdue_amt / due_amt))) END AS state
  FROM latest
), moves AS (
  SELECT CAST(date_trunc('month', CAST(TRY_STRPTIME(b.loan_start_date, '%Y-%m-%d') AS DATE) + to_months(b.n)) AS DATE) AS month,
    CAST(a.state AS INTEGER) AS from_state, CAST(b.state AS INTEGER) AS to_state
  FROM states a JOIN states b ON b.loan_id = a.loan_id AND b.n = a.n + 1
  WHERE regexp_full_match(b.loan_start_date, '\d{4}-\d{2}-\d{2}') AND TRY_STRPTIME(b.loan_start_date, '%Y-%m-%d') IS NOT NULL
), counts AS (SELECT month, from_state, to_state, COUNT(*) AS n_loans FROM moves GROUP BY ALL)
SELECT *, n_loans / SUM(n_loans) OVER (PARTITION BY month, from_state) AS share FROM counts
