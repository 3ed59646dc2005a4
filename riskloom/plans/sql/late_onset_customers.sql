-- Customers whose arrears appear only from instalment k on, for k = 4 and 5.
WITH ks AS (SELECT UNNEST([4, 5]) AS k),
c AS (
  SELECT k, Customer_ID,
    COALESCE(BOOL_OR(installment_num >= k AND overdue_amt > 0), false) AS late,
    COUNT(*) FILTER (WHERE installment_num < k) > 0
      AND COUNT(*) FILTER (WHERE installment_num < k) = COUNT(*) FILTER (WHERE installment_num < k AND overdue_amt = 0) AS clean
  FROM lms_loan_daily, ks WHERE Customer_ID IS NOT NULL GROUP BY k, Customer_ID
)
SELECT CAST(k AS INTEGER) AS k, Customer_ID FROM c WHERE late AND clean
