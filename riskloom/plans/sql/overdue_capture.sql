-- Ever-overdue customers and those already overdue by instalment four.
WITH c AS (
  SELECT COUNT(DISTINCT CASE WHEN overdue_amt > 0 THEN Customer_ID END) AS n_ever,
    COUNT(DISTINCT CASE WHEN overdue_amt > 0 AND installment_num <= 4 THEN Customer_ID END) AS n_by_4
  FROM lms_loan_daily WHERE Customer_ID IS NOT NULL
)
SELECT n_ever, n_by_4, CASE WHEN n_ever > 0 THEN n_by_4 / n_ever END AS capture FROM c
