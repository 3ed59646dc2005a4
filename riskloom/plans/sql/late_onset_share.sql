-- Share of customers whose arrears appear only from instalment k on (k = 4, 5), over two bases.
WITH ks AS (SELECT UNNEST([4, 5]) AS k),
c AS (
  SELECT k, Customer_ID,
    COALESCE(BOOL_OR(installment_num >= k AND overdue_amt > 0), false) AS late,
    COUNT(*) FILTER (WHERE installment_num < k) > 0
      AND COUNT(*) FILTER (WHERE installment_num < k) = COUNT(*) FILTER (WHERE installment_num < k AND overdue_amt = 0) AS clean,
    COALESCE(BOOL_OR(overdue_amt > 0), false) AS ever
  FROM lms_loan_daily, ks WHERE Customer_ID IS NOT NULL GROUP BY k, Customer_ID
), a AS (
  SELECT k, COUNT(*) FILTER (WHERE late AND clean) AS nq, COUNT(*) AS n_all,
    COUNT(*) FILTER (WHERE ever) AS n_ever, COUNT(*) FILTER (WHERE late AND clean AND ever) AS nq_ever
  FROM c GROUP BY k
)
SELECT CAST(k AS INTEGER) AS k, 'all' AS base, nq AS n_qualified, n_all AS n_base, 100.0 * nq / n_all AS pct FROM a
UNION ALL
SELECT CAST(k AS INTEGER), 'ever_overdue', nq_ever, n_ever, CASE WHEN n_ever > 0 THEN 100.0 * nq_ever / n_ever END FROM a
