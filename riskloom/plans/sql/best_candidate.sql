-- Per run month (2023-12 to 2024-12), the candidate with the highest OOT AUC among those dated by then.
WITH d AS (
  SELECT path, written_at, regexp_replace(body, ':\s*NaN', ': null', 'g') AS body FROM model_metadata
), v AS (
  SELECT body->>'$.model_version' AS model_version, written_at,
    TRY_CAST(json_extract(body, '$.results.oot.auc') AS DOUBLE) AS oot_auc
  FROM d WHERE json_valid(body)
), latest AS (
  SELECT model_version, CAST(regexp_extract(model_version, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS vdate, oot_auc
  FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY written_at DESC) = 1
), months AS (
  SELECT CAST(UNNEST(generate_series(DATE '2023-12-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS run_month
)
SELECT run_month, model_version, oot_auc FROM months JOIN latest ON vdate <= run_month
WHERE oot_auc IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_month ORDER BY oot_auc DESC, vdate DESC, model_version DESC) = 1
