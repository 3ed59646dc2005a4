-- Shared definition of the gold feature table over the raw tables (a CTE named feature_store).
WITH sa AS (
  WITH src AS (
    SELECT *, TRY_CAST(regexp_replace(Age, '_', '', 'g') AS DOUBLE) AS age_num
    FROM features_attributes
    WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
      AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
  ), aged AS (
    SELECT *, CASE WHEN trunc(age_num) < 0 THEN NULL
                   WHEN trunc(age_num) > 120 THEN 120
                   ELSE trunc(age_num) END AS age_clean
    FROM src
  )
  SELECT Customer_ID, Name, CAST(age_clean AS INTEGER) AS Age,
         CASE WHEN age_clean IS NOT NULL THEN 1 ELSE 0 END AS Age_valid,
         CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN SSN END AS SSN,
         CASE WHEN Occupation = '_______' THEN NULL ELSE Occupation END AS Occupation,
         CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM aged
), sf AS (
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
), sc AS (
  SELECT Customer_ID, CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date,
    CAST(fe_1 AS DOUBLE) AS fe_1, CAST(fe_2 AS DOUBLE) AS fe_2, CAST(fe_3 AS DOUBLE) AS fe_3,
    CAST(fe_4 AS DOUBLE) AS fe_4, CAST(fe_5 AS DOUBLE) AS fe_5, CAST(fe_6 AS DOUBLE) AS fe_6,
    CAST(fe_7 AS DOUBLE) AS fe_7, CAST(fe_8 AS DOUBLE) AS fe_8, CAST(fe_9 AS DOUBLE) AS fe_9,
    CAST(fe_10 AS DOUBLE) AS fe_10, CAST(fe_11 AS DOUBLE) AS fe_11, CAST(fe_12 AS DOUBLE) AS fe_12,
    CAST(fe_13 AS DOUBLE) AS fe_13, CAST(fe_14 AS DOUBLE) AS fe_14, CAST(fe_15 AS DOUBLE) AS fe_15,
    CAST(fe_16 AS DOUBLE) AS fe_16, CAST(fe_17 AS DOUBLE) AS fe_17, CAST(fe_18 AS DOUBLE) AS fe_18,
    CAST(fe_19 AS DOUBLE) AS fe_19, CAST(fe_20 AS DOUBLE) AS fe_20,
    extract_ts
  FROM feature_clickstream
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), sl AS (
  WITH src AS (
    SELECT *,
      CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS start_d,
      CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snap_d
    FROM lms_loan_daily
    WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
      AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
  )
  SELECT loan_id, Customer_ID, start_d AS loan_start_date, tenure, installment_num, loan_amt, due_amt,
    paid_amt, overdue_amt, balance, snap_d AS snapshot_date, extract_ts, installment_num AS mob,
    CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END AS dpd_flag,
    CAST(date_trunc('month', start_d) AS DATE) AS loan_start_month,
    CAST(date_trunc('month', snap_d) AS DATE) AS snapshot_month
  FROM src
), a1 AS (
  SELECT Customer_ID, snapshot_date, Age, Age_valid, Occupation FROM sa
  QUALIFY ROW_NUMBER() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY (CAST(Age IS NOT NULL AS INTEGER) + CAST(Age_valid IS NOT NULL AS INTEGER) + CAST(Occupation IS NOT NULL AS INTEGER)) DESC, Age DESC NULLS LAST, Age_valid DESC NULLS LAST, Occupation DESC NULLS LAST) = 1
), f1 AS (
  SELECT Customer_ID, snapshot_date, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Type_of_Loan_list, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Credit_History_Age_Months, Payment_of_Min_Amount, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance FROM sf
  QUALIFY ROW_NUMBER() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY (CAST(Annual_Income IS NOT NULL AS INTEGER) + CAST(Monthly_Inhand_Salary IS NOT NULL AS INTEGER) + CAST(Num_Bank_Accounts IS NOT NULL AS INTEGER) + CAST(Num_Credit_Card IS NOT NULL AS INTEGER) + CAST(Interest_Rate IS NOT NULL AS INTEGER) + CAST(Num_of_Loan IS NOT NULL AS INTEGER) + CAST(Type_of_Loan_list IS NOT NULL AS INTEGER) + CAST(Delay_from_due_date IS NOT NULL AS INTEGER) + CAST(Num_of_Delayed_Payment IS NOT NULL AS INTEGER) + CAST(Changed_Credit_Limit IS NOT NULL AS INTEGER) + CAST(Num_Credit_Inquiries IS NOT NULL AS INTEGER) + CAST(Credit_Mix IS NOT NULL AS INTEGER) + CAST(Outstanding_Debt IS NOT NULL AS INTEGER) + CAST(Credit_Utilization_Ratio IS NOT NULL AS INTEGER) + CAST(Credit_History_Age_Months IS NOT NULL AS INTEGER) + CAST(Payment_of_Min_Amount IS NOT NULL AS INTEGER) + CAST(Amount_invested_monthly IS NOT NULL AS INTEGER) + CAST(Payment_Behaviour IS NOT NULL AS INTEGER) + CAST(Monthly_Balance IS NOT NULL AS INTEGER)) DESC, Annual_Income DESC NULLS LAST, Monthly_Inhand_Salary DESC NULLS LAST, Num_Bank_Accounts DESC NULLS LAST, Num_Credit_Card DESC NULLS LAST, Interest_Rate DESC NULLS LAST, Num_of_Loan DESC NULLS LAST, Type_of_Loan_list DESC NULLS LAST, Delay_from_due_date DESC NULLS LAST, Num_of_Delayed_Payment DESC NULLS LAST, Changed_Credit_Limit DESC NULLS LAST, Num_Credit_Inquiries DESC NULLS LAST, Credit_Mix DESC NULLS LAST, Outstanding_Debt DESC NULLS LAST, Credit_Utilization_Ratio DESC NULLS LAST, Credit_History_Age_Months DESC NULLS LAST, Payment_of_Min_Amount DESC NULLS LAST, Amount_invested_monthly DESC NULLS LAST, Payment_Behaviour DESC NULLS LAST, Monthly_Balance DESC NULLS LAST) = 1
), static AS (
  SELECT * FROM a1 JOIN f1 USING (Customer_ID, snapshot_date)
), have AS (SELECT DISTINCT snapshot_date AS m FROM sc),
ready AS (
  SELECT CAST(m + k * INTERVAL 1 MONTH AS DATE) AS snapshot_date FROM have, (SELECT UNNEST([1, 2, 3]) AS k)
  GROUP BY 1 HAVING COUNT(*) = 3
), loans AS (
  SELECT DISTINCT Customer_ID, loan_start_date, loan_start_date AS snapshot_date FROM sl
  WHERE snapshot_date = loan_start_date AND loan_start_date IN (SELECT snapshot_date FROM ready)
), monthly AS (
  SELECT Customer_ID, snapshot_date,
    SUM(fe_1) AS s_fe_1, COUNT(fe_1) AS c_fe_1,
    SUM(fe_2) AS s_fe_2, COUNT(fe_2) AS c_fe_2,
    SUM(fe_3) AS s_fe_3, COUNT(fe_3) AS c_fe_3,
    SUM(fe_4) AS s_fe_4, COUNT(fe_4) AS c_fe_4,
    SUM(fe_5) AS s_fe_5, COUNT(fe_5) AS c_fe_5,
    SUM(fe_6) AS s_fe_6, COUNT(fe_6) AS c_fe_6,
    SUM(fe_7) AS s_fe_7, COUNT(fe_7) AS c_fe_7,
    SUM(fe_8) AS s_fe_8, COUNT(fe_8) AS c_fe_8,
    SUM(fe_9) AS s_fe_9, COUNT(fe_9) AS c_fe_9,
    SUM(fe_10) AS s_fe_10, COUNT(fe_10) AS c_fe_10,
    SUM(fe_11) AS s_fe_11, COUNT(fe_11) AS c_fe_11,
    SUM(fe_12) AS s_fe_12, COUNT(fe_12) AS c_fe_12,
    SUM(fe_13) AS s_fe_13, COUNT(fe_13) AS c_fe_13,
    SUM(fe_14) AS s_fe_14, COUNT(fe_14) AS c_fe_14,
    SUM(fe_15) AS s_fe_15, COUNT(fe_15) AS c_fe_15,
    SUM(fe_16) AS s_fe_16, COUNT(fe_16) AS c_fe_16,
    SUM(fe_17) AS s_fe_17, COUNT(fe_17) AS c_fe_17,
    SUM(fe_18) AS s_fe_18, COUNT(fe_18) AS c_fe_18,
    SUM(fe_19) AS s_fe_19, COUNT(fe_19) AS c_fe_19,
    SUM(fe_20) AS s_fe_20, COUNT(fe_20) AS c_fe_20,
    FIRST(fe_1 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_1,
    FIRST(fe_2 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_2,
    FIRST(fe_3 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_3,
    FIRST(fe_4 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_4,
    FIRST(fe_5 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_5,
    FIRST(fe_6 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_6,
    FIRST(fe_7 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_7,
    FIRST(fe_8 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_8,
    FIRST(fe_9 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_9,
    FIRST(fe_10 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_10,
    FIRST(fe_11 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_11,
    FIRST(fe_12 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_12,
    FIRST(fe_13 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_13,
    FIRST(fe_14 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_14,
    FIRST(fe_15 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_15,
    FIRST(fe_16 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_16,
    FIRST(fe_17 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_17,
    FIRST(fe_18 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_18,
    FIRST(fe_19 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_19,
    FIRST(fe_20 ORDER BY extract_ts ASC, (CAST(fe_1 IS NOT NULL AS INTEGER) + CAST(fe_2 IS NOT NULL AS INTEGER) + CAST(fe_3 IS NOT NULL AS INTEGER) + CAST(fe_4 IS NOT NULL AS INTEGER) + CAST(fe_5 IS NOT NULL AS INTEGER) + CAST(fe_6 IS NOT NULL AS INTEGER) + CAST(fe_7 IS NOT NULL AS INTEGER) + CAST(fe_8 IS NOT NULL AS INTEGER) + CAST(fe_9 IS NOT NULL AS INTEGER) + CAST(fe_10 IS NOT NULL AS INTEGER) + CAST(fe_11 IS NOT NULL AS INTEGER) + CAST(fe_12 IS NOT NULL AS INTEGER) + CAST(fe_13 IS NOT NULL AS INTEGER) + CAST(fe_14 IS NOT NULL AS INTEGER) + CAST(fe_15 IS NOT NULL AS INTEGER) + CAST(fe_16 IS NOT NULL AS INTEGER) + CAST(fe_17 IS NOT NULL AS INTEGER) + CAST(fe_18 IS NOT NULL AS INTEGER) + CAST(fe_19 IS NOT NULL AS INTEGER) + CAST(fe_20 IS NOT NULL AS INTEGER)) DESC, fe_1 ASC NULLS FIRST, fe_2 ASC NULLS FIRST, fe_3 ASC NULLS FIRST, fe_4 ASC NULLS FIRST, fe_5 ASC NULLS FIRST, fe_6 ASC NULLS FIRST, fe_7 ASC NULLS FIRST, fe_8 ASC NULLS FIRST, fe_9 ASC NULLS FIRST, fe_10 ASC NULLS FIRST, fe_11 ASC NULLS FIRST, fe_12 ASC NULLS FIRST, fe_13 ASC NULLS FIRST, fe_14 ASC NULLS FIRST, fe_15 ASC NULLS FIRST, fe_16 ASC NULLS FIRST, fe_17 ASC NULLS FIRST, fe_18 ASC NULLS FIRST, fe_19 ASC NULLS FIRST, fe_20 ASC NULLS FIRST) AS f_fe_20
  FROM sc GROUP BY Customer_ID, snapshot_date
), wanted AS (
  SELECT Customer_ID, loan_start_date, k, CAST(loan_start_date - k * INTERVAL 1 MONTH AS DATE) AS m
  FROM loans, (SELECT UNNEST([1, 2, 3]) AS k)
), lb AS (
  SELECT w.Customer_ID, w.loan_start_date,
    SUM(s_fe_1) / NULLIF(SUM(c_fe_1), 0) AS avg_fe_1_L3M,
    SUM(s_fe_2) / NULLIF(SUM(c_fe_2), 0) AS avg_fe_2_L3M,
    SUM(s_fe_3) / NULLIF(SUM(c_fe_3), 0) AS avg_fe_3_L3M,
    SUM(s_fe_4) / NULLIF(SUM(c_fe_4), 0) AS avg_fe_4_L3M,
    SUM(s_fe_5) / NULLIF(SUM(c_fe_5), 0) AS avg_fe_5_L3M,
    SUM(s_fe_6) / NULLIF(SUM(c_fe_6), 0) AS avg_fe_6_L3M,
    SUM(s_fe_7) / NULLIF(SUM(c_fe_7), 0) AS avg_fe_7_L3M,
    SUM(s_fe_8) / NULLIF(SUM(c_fe_8), 0) AS avg_fe_8_L3M,
    SUM(s_fe_9) / NULLIF(SUM(c_fe_9), 0) AS avg_fe_9_L3M,
    SUM(s_fe_10) / NULLIF(SUM(c_fe_10), 0) AS avg_fe_10_L3M,
    SUM(s_fe_11) / NULLIF(SUM(c_fe_11), 0) AS avg_fe_11_L3M,
    SUM(s_fe_12) / NULLIF(SUM(c_fe_12), 0) AS avg_fe_12_L3M,
    SUM(s_fe_13) / NULLIF(SUM(c_fe_13), 0) AS avg_fe_13_L3M,
    SUM(s_fe_14) / NULLIF(SUM(c_fe_14), 0) AS avg_fe_14_L3M,
    SUM(s_fe_15) / NULLIF(SUM(c_fe_15), 0) AS avg_fe_15_L3M,
    SUM(s_fe_16) / NULLIF(SUM(c_fe_16), 0) AS avg_fe_16_L3M,
    SUM(s_fe_17) / NULLIF(SUM(c_fe_17), 0) AS avg_fe_17_L3M,
    SUM(s_fe_18) / NULLIF(SUM(c_fe_18), 0) AS avg_fe_18_L3M,
    SUM(s_fe_19) / NULLIF(SUM(c_fe_19), 0) AS avg_fe_19_L3M,
    SUM(s_fe_20) / NULLIF(SUM(c_fe_20), 0) AS avg_fe_20_L3M,
    SUM(s_fe_1) AS sum_fe_1_L3M,
    SUM(s_fe_2) AS sum_fe_2_L3M,
    SUM(s_fe_3) AS sum_fe_3_L3M,
    SUM(s_fe_4) AS sum_fe_4_L3M,
    SUM(s_fe_5) AS sum_fe_5_L3M,
    SUM(s_fe_6) AS sum_fe_6_L3M,
    SUM(s_fe_7) AS sum_fe_7_L3M,
    SUM(s_fe_8) AS sum_fe_8_L3M,
    SUM(s_fe_9) AS sum_fe_9_L3M,
    SUM(s_fe_10) AS sum_fe_10_L3M,
    SUM(s_fe_11) AS sum_fe_11_L3M,
    SUM(s_fe_12) AS sum_fe_12_L3M,
    SUM(s_fe_13) AS sum_fe_13_L3M,
    SUM(s_fe_14) AS sum_fe_14_L3M,
    SUM(s_fe_15) AS sum_fe_15_L3M,
    SUM(s_fe_16) AS sum_fe_16_L3M,
    SUM(s_fe_17) AS sum_fe_17_L3M,
    SUM(s_fe_18) AS sum_fe_18_L3M,
    SUM(s_fe_19) AS sum_fe_19_L3M,
    SUM(s_fe_20) AS sum_fe_20_L3M,
    MAX(CASE WHEN k = 1 THEN f_fe_1 END) AS fe_1_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_2 END) AS fe_2_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_3 END) AS fe_3_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_4 END) AS fe_4_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_5 END) AS fe_5_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_6 END) AS fe_6_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_7 END) AS fe_7_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_8 END) AS fe_8_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_9 END) AS fe_9_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_10 END) AS fe_10_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_11 END) AS fe_11_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_12 END) AS fe_12_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_13 END) AS fe_13_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_14 END) AS fe_14_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_15 END) AS fe_15_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_16 END) AS fe_16_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_17 END) AS fe_17_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_18 END) AS fe_18_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_19 END) AS fe_19_LM,
    MAX(CASE WHEN k = 1 THEN f_fe_20 END) AS fe_20_LM
  FROM wanted w LEFT JOIN monthly ON monthly.Customer_ID = w.Customer_ID AND monthly.snapshot_date = w.m
  GROUP BY w.Customer_ID, w.loan_start_date
), feature_store AS (
  SELECT lb.Customer_ID, lb.loan_start_date, lb.loan_start_date AS snapshot_date,
  s.Age, s.Age_valid, s.Occupation,
  s.Annual_Income, s.Monthly_Inhand_Salary, s.Num_Bank_Accounts, s.Num_Credit_Card, s.Interest_Rate, s.Num_of_Loan, s.Delay_from_due_date, s.Num_of_Delayed_Payment, s.Changed_Credit_Limit, s.Num_Credit_Inquiries, s.Credit_Mix, s.Outstanding_Debt, s.Credit_Utilization_Ratio, s.Credit_History_Age_Months, s.Payment_of_Min_Amount, s.Amount_invested_monthly, s.Payment_Behaviour, s.Monthly_Balance,
  COALESCE(lb.avg_fe_1_L3M, 0) AS avg_fe_1_L3M, COALESCE(lb.avg_fe_2_L3M, 0) AS avg_fe_2_L3M, COALESCE(lb.avg_fe_3_L3M, 0) AS avg_fe_3_L3M, COALESCE(lb.avg_fe_4_L3M, 0) AS avg_fe_4_L3M, COALESCE(lb.avg_fe_5_L3M, 0) AS avg_fe_5_L3M, COALESCE(lb.avg_fe_6_L3M, 0) AS avg_fe_6_L3M, COALESCE(lb.avg_fe_7_L3M, 0) AS avg_fe_7_L3M, COALESCE(lb.avg_fe_8_L3M, 0) AS avg_fe_8_L3M, COALESCE(lb.avg_fe_9_L3M, 0) AS avg_fe_9_L3M, COALESCE(lb.avg_fe_10_L3M, 0) AS avg_fe_10_L3M, COALESCE(lb.avg_fe_11_L3M, 0) AS avg_fe_11_L3M, COALESCE(lb.avg_fe_12_L3M, 0) AS avg_fe_12_L3M, COALESCE(lb.avg_fe_13_L3M, 0) AS avg_fe_13_L3M, COALESCE(lb.avg_fe_14_L3M, 0) AS avg_fe_14_L3M, COALESCE(lb.avg_fe_15_L3M, 0) AS avg_fe_15_L3M, COALESCE(lb.avg_fe_16_L3M, 0) AS avg_fe_16_L3M, COALESCE(lb.avg_fe_17_L3M, 0) AS avg_fe_17_L3M, COALESCE(lb.avg_fe_18_L3M, 0) AS avg_fe_18_L3M, COALESCE(lb.avg_fe_19_L3M, 0) AS avg_fe_19_L3M, COALESCE(lb.avg_fe_20_L3M, 0) AS avg_fe_20_L3M, COALESCE(lb.sum_fe_1_L3M, 0) AS sum_fe_1_L3M, COALESCE(lb.sum_fe_2_L3M, 0) AS sum_fe_2_L3M, COALESCE(lb.sum_fe_3_L3M, 0) AS sum_fe_3_L3M, COALESCE(lb.sum_fe_4_L3M, 0) AS sum_fe_4_L3M, COALESCE(lb.sum_fe_5_L3M, 0) AS sum_fe_5_L3M, COALESCE(lb.sum_fe_6_L3M, 0) AS sum_fe_6_L3M, COALESCE(lb.sum_fe_7_L3M, 0) AS sum_fe_7_L3M, COALESCE(lb.sum_fe_8_L3M, 0) AS sum_fe_8_L3M, COALESCE(lb.sum_fe_9_L3M, 0) AS sum_fe_9_L3M, COALESCE(lb.sum_fe_10_L3M, 0) AS sum_fe_10_L3M, COALESCE(lb.sum_fe_11_L3M, 0) AS sum_fe_11_L3M, COALESCE(lb.sum_fe_12_L3M, 0) AS sum_fe_12_L3M, COALESCE(lb.sum_fe_13_L3M, 0) AS sum_fe_13_L3M, COALESCE(lb.sum_fe_14_L3M, 0) AS sum_fe_14_L3M, COALESCE(lb.sum_fe_15_L3M, 0) AS sum_fe_15_L3M, COALESCE(lb.sum_fe_16_L3M, 0) AS sum_fe_16_L3M, COALESCE(lb.sum_fe_17_L3M, 0) AS sum_fe_17_L3M, COALESCE(lb.sum_fe_18_L3M, 0) AS sum_fe_18_L3M, COALESCE(lb.sum_fe_19_L3M, 0) AS sum_fe_19_L3M, COALESCE(lb.sum_fe_20_L3M, 0) AS sum_fe_20_L3M, COALESCE(lb.fe_1_LM, 0) AS fe_1_LM, COALESCE(lb.fe_2_LM, 0) AS fe_2_LM, COALESCE(lb.fe_3_LM, 0) AS fe_3_LM, COALESCE(lb.fe_4_LM, 0) AS fe_4_LM, COALESCE(lb.fe_5_LM, 0) AS fe_5_LM, COALESCE(lb.fe_6_LM, 0) AS fe_6_LM, COALESCE(lb.fe_7_LM, 0) AS fe_7_LM, COALESCE(lb.fe_8_LM, 0) AS fe_8_LM, COALESCE(lb.fe_9_LM, 0) AS fe_9_LM, COALESCE(lb.fe_10_LM, 0) AS fe_10_LM, COALESCE(lb.fe_11_LM, 0) AS fe_11_LM, COALESCE(lb.fe_12_LM, 0) AS fe_12_LM, COALESCE(lb.fe_13_LM, 0) AS fe_13_LM, COALESCE(lb.fe_14_LM, 0) AS fe_14_LM, COALESCE(lb.fe_15_LM, 0) AS fe_15_LM, COALESCE(lb.fe_16_LM, 0) AS fe_16_LM, COALESCE(lb.fe_17_LM, 0) AS fe_17_LM, COALESCE(lb.fe_18_LM, 0) AS fe_18_LM, COALESCE(lb.fe_19_LM, 0) AS fe_19_LM, COALESCE(lb.fe_20_LM, 0) AS fe_20_LM,
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Auto Loan') THEN 1 ELSE 0 END AS "LoanType_Auto_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Credit-Builder Loan') THEN 1 ELSE 0 END AS "LoanType_Credit-Builder_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Debt Consolidation Loan') THEN 1 ELSE 0 END AS "LoanType_Debt_Consolidation_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Home Equity Loan') THEN 1 ELSE 0 END AS "LoanType_Home_Equity_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Mortgage Loan') THEN 1 ELSE 0 END AS "LoanType_Mortgage_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Not Specified') THEN 1 ELSE 0 END AS "LoanType_Not_Specified",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Payday Loan') THEN 1 ELSE 0 END AS "LoanType_Payday_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Personal Loan') THEN 1 ELSE 0 END AS "LoanType_Personal_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'Student Loan') THEN 1 ELSE 0 END AS "LoanType_Student_Loan",
  CASE WHEN list_contains(CASE WHEN len(COALESCE(Type_of_Loan_list, [])) > 0 THEN Type_of_Loan_list ELSE ['No_Loan'] END, 'No_Loan') THEN 1 ELSE 0 END AS "LoanType_No_Loan"
  FROM lb
  LEFT JOIN static s ON s.Customer_ID = lb.Customer_ID AND s.snapshot_date = lb.loan_start_date
)
