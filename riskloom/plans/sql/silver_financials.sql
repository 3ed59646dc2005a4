-- Cleaned financial snapshots: junk to null, capped counts, parsed loan lists and history length.
WITH src AS (
  SELECT *,
    CASE WHEN Type_of_Loan IS NULL THEN CAST([] AS VARCHAR[])
         ELSE string_split_regex(regexp_replace(Type_of_Loan, '\band\s+', '', 'g'), ',\s*') END AS loans,
    TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '(\d+)\s+Years', 1), '') AS INTEGER) AS yrs,
    TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '(\d+)\s+Months', 1), '') AS INTEGER) AS mths
  FROM features_financials
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), num AS (
  SELECT *,
    trunc(TRY_CAST(regexp_replace(Num_Bank_Accounts, '_', '', 'g') AS DOUBLE)) AS nba,
    trunc(TRY_CAST(regexp_replace(Num_Credit_Card, '_', '', 'g') AS DOUBLE)) AS ncc,
    trunc(TRY_CAST(regexp_replace(Interest_Rate, '_', '', 'g') AS DOUBLE)) AS ir,
    trunc(TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '_', '', 'g') AS DOUBLE)) AS ndp
  FROM src
)
SELECT Customer_ID,
  round(TRY_CAST(regexp_replace(Annual_Income, '_', '', 'g') AS DOUBLE), 2) AS Annual_Income,
  TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) AS Monthly_Inhand_Salary,
  CAST(CASE WHEN nba < 0 THEN NULL WHEN nba > 11 THEN 11 ELSE nba END AS INTEGER) AS Num_Bank_Accounts,
  CAST(CASE WHEN ncc > 11 THEN 11 ELSE ncc END AS INTEGER) AS Num_Credit_Card,
  CAST(CASE WHEN ir > 34 THEN 34 ELSE ir END AS INTEGER) AS Interest_Rate,
  CAST(len(loans) AS INTEGER) AS Num_of_Loan,
  Type_of_Loan,
  loans AS Type_of_Loan_list,
  CAST(trunc(TRY_CAST(Delay_from_due_date AS DOUBLE)) AS INTEGER) AS Delay_from_due_date,
  CAST(CASE WHEN ndp > 28 THEN 28 ELSE ndp END AS INTEGER) AS Num_of_Delayed_Payment,
  CASE WHEN Changed_Credit_Limit = '_' THEN NULL ELSE round(TRY_CAST(Changed_Credit_Limit AS DOUBLE), 2) END AS Changed_Credit_Limit,
  CAST(trunc(TRY_CAST(Num_Credit_Inquiries AS DOUBLE)) AS INTEGER) AS Num_Credit_Inquiries,
  CASE WHEN Credit_Mix = '_' THEN NULL ELSE Credit_Mix END AS Credit_Mix,
  TRY_CAST(regexp_replace(Outstanding_Debt, '_', '', 'g') AS DOUBLE) AS Outstanding_Debt,
  TRY_CAST(Credit_Utilization_Ratio AS DOUBLE) AS Credit_Utilization_Ratio,
  Credit_History_Age,
  yrs AS Credit_History_Years,
  mths AS Credit_History_Months,
  yrs * 12 + mths AS Credit_History_Age_Months,
  Payment_of_Min_Amount,
  TRY_CAST(Total_EMI_per_month AS DOUBLE) AS Total_EMI_per_month,
  TRY_CAST(regexp_replace(Amount_invested_monthly, '^_+|_+$', '', 'g') AS DOUBLE) AS Amount_invested_monthly,
  CASE WHEN Payment_Behaviour = '!@9#%8' THEN NULL ELSE Payment_Behaviour END AS Payment_Behaviour,
  CASE WHEN Monthly_Balance = '__-333333333333333333333333333__' THEN NULL
       ELSE TRY_CAST(Monthly_Balance AS DOUBLE) END AS Monthly_Balance,
  CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date
FROM num
