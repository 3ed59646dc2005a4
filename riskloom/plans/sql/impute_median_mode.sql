-- uses: _training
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
SELECT 'Age' AS "column", quantile_cont(CAST(Age AS DOUBLE), 0.5) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM tr
UNION ALL SELECT 'Num_Bank_Accounts', quantile_cont(CAST(Num_Bank_Accounts AS DOUBLE), 0.5), NULL FROM tr
UNION ALL SELECT 'Changed_Credit_Limit', quantile_cont(Changed_Credit_Limit, 0.5), NULL FROM tr
UNION ALL SELECT 'Monthly_Balance', quantile_cont(Monthly_Balance, 0.5), NULL FROM tr
UNION ALL SELECT col, NULL, value FROM modes
