-- Instalments skipped or with a balance that doesn't follow from the one before and the payment.
WITH latest AS (
  SELECT loan_id, installment_num AS n, loan_amt, paid_amt, balance FROM lms_loan_daily
  QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id, installment_num ORDER BY extract_ts DESC) = 1
), pairs AS (
  SELECT b.*, (SELECT MAX(a.n) FROM latest a WHERE a.loan_id = b.loan_id AND a.n < b.n) AS last_n FROM latest b
), compared AS (
  SELECT p.loan_id, p.n AS installment_num, p.n - COALESCE(p.last_n, -1) - 1 AS n_missing,
    round(CASE WHEN p.last_n IS NULL THEN p.loan_amt ELSE a.balance END - p.paid_amt - p.balance, 2) AS gap
  FROM pairs p LEFT JOIN latest a ON a.loan_id = p.loan_id AND a.n = p.last_n
)
SELECT loan_id, installment_num, n_missing, CASE WHEN n_missing = 0 THEN gap END AS gap
FROM compared WHERE n_missing > 0 OR abs(gap) >= 0.02
