-- uses: _training
-- Model input order: imputed numerics, one-hot columns by column and position, then every other feature.
, tr AS (SELECT * FROM rows WHERE split = 'train'),
v AS (
  SELECT DISTINCT 'Occupation' AS "column", Occupation AS value FROM tr
  UNION SELECT DISTINCT 'Credit_Mix', Credit_Mix FROM tr
  UNION SELECT DISTINCT 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM tr
  UNION SELECT DISTINCT 'Payment_Behaviour', Payment_Behaviour FROM tr
)
, vocab AS (
SELECT "column", value,
  CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value COLLATE "C" NULLS LAST) AS INTEGER) AS position,
  CASE WHEN value IS NULL THEN "column" || '_None' ELSE "column" || '_' || value END AS output_column
FROM v
)
, firsts(p, name) AS (VALUES
  (1, 'Age'),
  (2, 'Num_Bank_Accounts'),
  (3, 'Changed_Credit_Limit'),
  (4, 'Monthly_Balance')
), hot AS (
  SELECT 4 + ROW_NUMBER() OVER (ORDER BY CASE "column" WHEN 'Occupation' THEN 0 WHEN 'Credit_Mix' THEN 1 WHEN 'Payment_of_Min_Amount' THEN 2 WHEN 'Payment_Behaviour' THEN 3 END, position) AS p, output_column AS name FROM vocab
), rest(p, name) AS (VALUES
  (1, 'Age_valid'),
  (2, 'Annual_Income'),
  (3, 'Monthly_Inhand_Salary'),
  (4, 'Num_Credit_Card'),
  (5, 'Interest_Rate'),
  (6, 'Num_of_Loan'),
  (7, 'Delay_from_due_date'),
  (8, 'Num_of_Delayed_Payment'),
  (9, 'Num_Credit_Inquiries'),
  (10, 'Outstanding_Debt'),
  (11, 'Credit_Utilization_Ratio'),
  (12, 'Credit_History_Age_Months'),
  (13, 'Amount_invested_monthly'),
  (14, 'avg_fe_1_L3M'),
  (15, 'avg_fe_2_L3M'),
  (16, 'avg_fe_3_L3M'),
  (17, 'avg_fe_4_L3M'),
  (18, 'avg_fe_5_L3M'),
  (19, 'avg_fe_6_L3M'),
  (20, 'avg_fe_7_L3M'),
  (21, 'avg_fe_8_L3M'),
  (22, 'avg_fe_9_L3M'),
  (23, 'avg_fe_10_L3M'),
  (24, 'avg_fe_11_L3M'),
  (25, 'avg_fe_12_L3M'),
  (26, 'avg_fe_13_L3M'),
  (27, 'avg_fe_14_L3M'),
  (28, 'avg_fe_15_L3M'),
  (29, 'avg_fe_16_L3M'),
  (30, 'avg_fe_17_L3M'),
  (31, 'avg_fe_18_L3M'),
  (32, 'avg_fe_19_L3M'),
  (33, 'avg_fe_20_L3M'),
  (34, 'sum_fe_1_L3M'),
  (35, 'sum_fe_2_L3M'),
  (36, 'sum_fe_3_L3M'),
  (37, 'sum_fe_4_L3M'),
  (38, 'sum_fe_5_L3M'),
  (39, 'sum_fe_6_L3M'),
  (40, 'sum_fe_7_L3M'),
  (41, 'sum_fe_8_L3M'),
  (42, 'sum_fe_9_L3M'),
  (43, 'sum_fe_10_L3M'),
  (44, 'sum_fe_11_L3M'),
  (45, 'sum_fe_12_L3M'),
  (46, 'sum_fe_13_L3M'),
  (47, 'sum_fe_14_L3M'),
  (48, 'sum_fe_15_L3M'),
  (49, 'sum_fe_16_L3M'),
  (50, 'sum_fe_17_L3M'),
  (51, 'sum_fe_18_L3M'),
  (52, 'sum_fe_19_L3M'),
  (53, 'sum_fe_20_L3M'),
  (54, 'fe_1_LM'),
  (55, 'fe_2_LM'),
  (56, 'fe_3_LM'),
  (57, 'fe_4_LM'),
  (58, 'fe_5_LM'),
  (59, 'fe_6_LM'),
  (60, 'fe_7_LM'),
  (61, 'fe_8_LM'),
  (62, 'fe_9_LM'),
  (63, 'fe_10_LM'),
  (64, 'fe_11_LM'),
  (65, 'fe_12_LM'),
  (66, 'fe_13_LM'),
  (67, 'fe_14_LM'),
  (68, 'fe_15_LM'),
  (69, 'fe_16_LM'),
  (70, 'fe_17_LM'),
  (71, 'fe_18_LM'),
  (72, 'fe_19_LM'),
  (73, 'fe_20_LM'),
  (74, 'LoanType_Auto_Loan'),
  (75, 'LoanType_Credit-Builder_Loan'),
  (76, 'LoanType_Debt_Consolidation_Loan'),
  (77, 'LoanType_Home_Equity_Loan'),
  (78, 'LoanType_Mortgage_Loan'),
  (79, 'LoanType_Not_Specified'),
  (80, 'LoanType_Payday_Loan'),
  (81, 'LoanType_Personal_Loan'),
  (82, 'LoanType_Student_Loan'),
  (83, 'LoanType_No_Loan')
)
SELECT CAST(p AS INTEGER) AS position, name AS feature_name FROM firsts
UNION ALL SELECT CAST(p AS INTEGER), name FROM hot
UNION ALL SELECT CAST(p + (SELECT COUNT(*) FROM hot) + 4 AS INTEGER), name FROM rest
