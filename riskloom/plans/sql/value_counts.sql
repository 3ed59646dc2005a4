-- Frequency, share and rank of raw categorical values (nulls left out).
WITH t AS (
  SELECT 'Occupation' AS "column", Occupation AS value FROM features_attributes
  UNION ALL SELECT 'Credit_Mix', Credit_Mix FROM features_financials
  UNION ALL SELECT 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM features_financials
  UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour FROM features_financials
), c AS (
  SELECT "column", value, COUNT(*) AS n FROM t WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value, n, n / SUM(n) OVER (PARTITION BY "column") AS share,
  CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") AS INTEGER) AS rank
FROM c
