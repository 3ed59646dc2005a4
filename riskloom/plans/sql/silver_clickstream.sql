-- Typed activity snapshots: keyed rows, measures as doubles.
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
