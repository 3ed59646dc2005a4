-- Cleaned attribute snapshots: keyed rows with a yyyy-MM-dd snapshot date.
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
