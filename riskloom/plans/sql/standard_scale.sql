-- uses: _training
-- Mean and population std of each numeric model input over filled train rows.
, tr AS (SELECT * FROM rows WHERE split = 'train'),
modes AS (
  SELECT col, value FROM (
    SELECT col, value, COUNT(*) AS n FROM (
      SELECT 'Occupation' AS col, Occupation AS value FROM tr
      UNION ALL SELECT 'Credit_Mix', Credit_Mix FROM tr
      UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour FROM tr) u
    WHERE value IS NOT NULL GROUP BY ALL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY col ORDER BY n DESC, value COLLATE "C") = 1
)
, fills AS (
SELECT 'Age' AS "column", quantile_cont(CAST(Age AS DOUBLE), 0.5) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM tr
UNION ALL SELECT 'Num_Bank_Accounts', quantile_cont(CAST(Num_Bank_Accounts AS DOUBLE), 0.5), NULL FROM tr
UNION ALL SELECT 'Changed_Credit_Limit', quantile_cont(Changed_Credit_Limit, 0.5), NULL FROM tr
UNION ALL SELECT 'Monthly_Balance', quantile_cont(Monthly_Balance, 0.5), NULL FROM tr
UNION ALL SELECT col, NULL, value FROM modes
)
, stats AS (
SELECT 'Age' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT COALESCE(CAST("Age" AS DOUBLE), (SELECT fill_number FROM fills WHERE "column" = 'Age')) AS v FROM tr)
UNION ALL SELECT 'Age_valid' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Age_valid" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Annual_Income' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Annual_Income" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Monthly_Inhand_Salary' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Monthly_Inhand_Salary" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Num_Bank_Accounts' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT COALESCE(CAST("Num_Bank_Accounts" AS DOUBLE), (SELECT fill_number FROM fills WHERE "column" = 'Num_Bank_Accounts')) AS v FROM tr)
UNION ALL SELECT 'Num_Credit_Card' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Num_Credit_Card" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Interest_Rate' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Interest_Rate" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Num_of_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Num_of_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Delay_from_due_date' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Delay_from_due_date" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Num_of_Delayed_Payment' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Num_of_Delayed_Payment" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Changed_Credit_Limit' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT COALESCE(CAST("Changed_Credit_Limit" AS DOUBLE), (SELECT fill_number FROM fills WHERE "column" = 'Changed_Credit_Limit')) AS v FROM tr)
UNION ALL SELECT 'Num_Credit_Inquiries' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Num_Credit_Inquiries" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Outstanding_Debt' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Outstanding_Debt" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Credit_Utilization_Ratio' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Credit_Utilization_Ratio" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Credit_History_Age_Months' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Credit_History_Age_Months" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Amount_invested_monthly' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("Amount_invested_monthly" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'Monthly_Balance' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT COALESCE(CAST("Monthly_Balance" AS DOUBLE), (SELECT fill_number FROM fills WHERE "column" = 'Monthly_Balance')) AS v FROM tr)
UNION ALL SELECT 'avg_fe_1_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_1_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_2_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_2_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_3_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_3_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_4_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_4_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_5_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_5_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_6_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_6_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_7_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_7_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_8_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_8_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_9_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_9_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_10_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_10_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_11_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_11_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_12_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_12_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_13_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_13_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_14_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_14_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_15_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_15_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_16_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_16_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_17_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_17_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_18_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_18_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_19_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_19_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'avg_fe_20_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("avg_fe_20_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_1_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_1_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_2_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_2_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_3_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_3_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_4_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_4_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_5_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_5_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_6_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_6_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_7_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_7_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_8_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_8_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_9_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_9_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_10_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_10_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_11_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_11_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_12_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_12_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_13_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_13_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_14_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_14_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_15_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_15_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_16_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_16_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_17_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_17_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_18_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_18_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_19_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_19_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'sum_fe_20_L3M' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("sum_fe_20_L3M" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_1_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_1_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_2_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_2_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_3_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_3_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_4_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_4_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_5_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_5_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_6_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_6_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_7_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_7_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_8_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_8_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_9_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_9_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_10_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_10_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_11_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_11_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_12_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_12_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_13_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_13_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_14_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_14_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_15_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_15_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_16_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_16_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_17_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_17_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_18_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_18_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_19_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_19_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'fe_20_LM' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("fe_20_LM" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Auto_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Auto_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Credit-Builder_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Credit-Builder_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Debt_Consolidation_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Debt_Consolidation_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Home_Equity_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Home_Equity_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Mortgage_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Mortgage_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Not_Specified' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Not_Specified" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Payday_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Payday_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Personal_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Personal_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_Student_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_Student_Loan" AS DOUBLE) AS v FROM tr)
UNION ALL SELECT 'LoanType_No_Loan' AS "column", AVG(v) AS mean, STDDEV_POP(v) AS std FROM (SELECT CAST("LoanType_No_Loan" AS DOUBLE) AS v FROM tr)
)
SELECT "column", mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS divisor FROM stats
