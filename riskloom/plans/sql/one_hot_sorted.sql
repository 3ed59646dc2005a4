-- uses: _training
, tr AS (SELECT * FROM rows WHERE split = 'train'),
v AS (
  SELECT DISTINCT 'Occupation' AS "column", Occupation AS value FROM tr
  UNION SELECT DISTINCT 'Credit_Mix', Credit_Mix FROM tr
  UNION SELECT DISTINCT 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM tr
  UNION SELECT DISTINCT 'Payment_Behaviour', Payment_Behaviour FROM tr
)
SELECT "column", value,
  CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value COLLATE "C" NULLS LAST) AS INTEGER) AS position,
  CASE WHEN value IS NULL THEN "column" || '_None' ELSE "column" || '_' || value END AS output_column
FROM v
