-- Rows per month in each decile bin of the 2024-01 baseline of activity measure fe_8.
WITH c AS (
  SELECT CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date, CAST(fe_8 AS DOUBLE) AS v
  FROM feature_clickstream
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
), e AS (
  SELECT quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM c WHERE snapshot_date = DATE '2024-01-01' AND v IS NOT NULL
)
SELECT snapshot_date, CAST(CASE WHEN v IS NULL THEN 10 ELSE 1 + len(list_filter(edges, lambda x: x < v)) END AS INTEGER) AS bin,
  COUNT(*) AS n
FROM c, e WHERE snapshot_date IS NOT NULL GROUP BY ALL
