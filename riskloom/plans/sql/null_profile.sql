-- uses: _training
-- Train columns with nulls but no imputation rule.
, tr AS (SELECT * FROM rows WHERE split = 'train'),
np AS (
SELECT 'Customer_ID' AS "column", 'other' AS kind, COUNT(*) FILTER (WHERE "Customer_ID" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'loan_start_date' AS "column", 'other' AS kind, COUNT(*) FILTER (WHERE "loan_start_date" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'snapshot_date' AS "column", 'other' AS kind, COUNT(*) FILTER (WHERE "snapshot_date" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Age_valid' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Age_valid" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Annual_Income' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Annual_Income" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Monthly_Inhand_Salary' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Monthly_Inhand_Salary" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Num_Credit_Card' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Num_Credit_Card" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Interest_Rate' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Interest_Rate" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Num_of_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Num_of_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Delay_from_due_date' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Delay_from_due_date" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Num_of_Delayed_Payment' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Num_of_Delayed_Payment" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Num_Credit_Inquiries' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Num_Credit_Inquiries" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Outstanding_Debt' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Outstanding_Debt" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Credit_Utilization_Ratio' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Credit_Utilization_Ratio" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Credit_History_Age_Months' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Credit_History_Age_Months" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Payment_of_Min_Amount' AS "column", 'other' AS kind, COUNT(*) FILTER (WHERE "Payment_of_Min_Amount" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'Amount_invested_monthly' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "Amount_invested_monthly" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_1_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_1_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_2_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_2_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_3_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_3_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_4_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_4_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_5_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_5_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_6_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_6_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_7_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_7_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_8_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_8_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_9_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_9_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_10_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_10_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_11_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_11_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_12_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_12_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_13_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_13_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_14_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_14_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_15_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_15_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_16_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_16_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_17_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_17_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_18_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_18_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_19_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_19_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'avg_fe_20_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "avg_fe_20_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_1_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_1_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_2_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_2_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_3_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_3_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_4_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_4_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_5_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_5_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_6_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_6_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_7_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_7_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_8_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_8_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_9_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_9_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_10_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_10_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_11_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_11_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_12_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_12_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_13_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_13_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_14_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_14_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_15_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_15_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_16_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_16_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_17_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_17_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_18_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_18_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_19_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_19_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'sum_fe_20_L3M' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "sum_fe_20_L3M" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_1_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_1_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_2_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_2_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_3_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_3_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_4_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_4_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_5_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_5_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_6_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_6_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_7_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_7_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_8_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_8_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_9_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_9_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_10_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_10_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_11_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_11_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_12_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_12_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_13_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_13_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_14_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_14_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_15_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_15_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_16_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_16_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_17_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_17_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_18_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_18_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_19_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_19_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'fe_20_LM' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "fe_20_LM" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Auto_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Auto_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Credit-Builder_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Credit-Builder_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Debt_Consolidation_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Debt_Consolidation_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Home_Equity_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Home_Equity_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Mortgage_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Mortgage_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Not_Specified' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Not_Specified" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Payday_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Payday_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Personal_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Personal_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_Student_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_Student_Loan" IS NULL) AS n_null FROM tr
UNION ALL SELECT 'LoanType_No_Loan' AS "column", 'numeric' AS kind, COUNT(*) FILTER (WHERE "LoanType_No_Loan" IS NULL) AS n_null FROM tr
)
SELECT * FROM np WHERE n_null > 0
