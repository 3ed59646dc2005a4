-- uses: _feature_store
-- Frequency-ordered one-hot vocabulary of the whole-history train loans (nulls get no category).
, hl AS (
  SELECT Customer_ID,
    CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(TRY_STRPTIME(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
    overdue_amt
  FROM lms_loan_daily
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL
), hloans AS (
  SELECT Customer_ID, loan_start_date, CAST(MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS INTEGER) AS default_flag
  FROM hl WHERE loan_start_date > DATE '2023-03-01' GROUP BY ALL
), hb AS (
  SELECT *, datediff('month', loan_start_date, (SELECT MAX(loan_start_date) FROM hloans)) AS back FROM hloans
)
, hs AS (
SELECT Customer_ID, loan_start_date,
  CASE WHEN back = 0 THEN 'oot' WHEN back BETWEEN 1 AND 3 THEN 'test' WHEN back BETWEEN 4 AND 6 THEN 'val'
       WHEN back BETWEEN 7 AND 21 THEN 'train' END AS split,
  default_flag
FROM hb WHERE back BETWEEN 0 AND 21
)
, tr AS (
  SELECT fs.* FROM feature_store fs
  WHERE (fs.Customer_ID, fs.loan_start_date) IN (SELECT (Customer_ID, loan_start_date) FROM hs WHERE split = 'train')
), c AS (
  SELECT "column", value, COUNT(*) AS n FROM (
    SELECT 'Occupation' AS "column", Occupation AS value FROM tr
    UNION ALL SELECT 'Credit_Mix', Credit_Mix FROM tr
    UNION ALL SELECT 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM tr
    UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour FROM tr) u
  WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value,
  CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") AS INTEGER) AS position,
  "column" || '_' || regexp_replace(value, '[ /\-]', '_', 'g') AS output_column
FROM c
