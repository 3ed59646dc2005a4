-- Late-arrears flag and clean-start flag per customer, a missing side counting as false.
WITH c AS (
  SELECT Customer_ID,
    COALESCE(BOOL_OR(installment_num >= 4 AND overdue_amt > 0), false) AS flag_a,
    COUNT(*) FILTER (WHERE installment_num < 4) > 0
      AND COUNT(*) FILTER (WHERE installment_num < 4) = COUNT(*) FILTER (WHERE installment_num < 4 AND overdue_amt = 0) AS flag_b
  FROM lms_loan_daily WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
)
SELECT Customer_ID, flag_a, flag_b, flag_a AND flag_b AS "both" FROM c
