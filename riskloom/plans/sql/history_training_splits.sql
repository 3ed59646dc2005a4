-- Loans after the 2023-03-01 cutoff with the ever-overdue flag and calendar splits counted back from the latest month.
WITH l AS (
  SELECT Customer_ID,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
    overdue_amt
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), loans AS (
  SELECT Customer_ID, loan_start_date, CAST(MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS INTEGER) AS default_flag
  FROM l WHERE loan_start_date > DATE '2023-03-01' GROUP BY ALL
), b AS (
  SELECT *, datediff('month', loan_start_date, (SELECT MAX(loan_start_date) FROM loans)) AS back FROM loans
)
SELECT Customer_ID, loan_start_date,
  CASE WHEN back = 0 THEN 'oot' WHEN back BETWEEN 1 AND 3 THEN 'test' WHEN back BETWEEN 4 AND 6 THEN 'val'
       WHEN back BETWEEN 7 AND 21 THEN 'train' END AS split,
  default_flag
FROM b WHERE back BETWEEN 0 AND 21
