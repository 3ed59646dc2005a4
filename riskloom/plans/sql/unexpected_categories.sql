-- Loan-type list elements that are neither an expected type nor the default.
WITH f AS (
  SELECT CASE WHEN Type_of_Loan IS NULL THEN CAST([] AS VARCHAR[])
              ELSE string_split_regex(regexp_replace(Type_of_Loan, '\band\s+', '', 'g'), ',\s*') END AS loans
  FROM features_financials
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), e AS (SELECT UNNEST(list_distinct(loans)) AS value FROM f)
SELECT value, COUNT(*) AS n_rows FROM e
WHERE value NOT IN ('Auto Loan', 'Credit-Builder Loan', 'Debt Consolidation Loan', 'Home Equity Loan',
                    'Mortgage Loan', 'Not Specified', 'Payday Loan', 'Personal Loan', 'Student Loan', 'No_Loan')
GROUP BY value
