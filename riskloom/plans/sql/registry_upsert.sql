-- Registry rows of the latest document per version, with credit_model_2024-05-01 as the deployed version.
WITH d AS (
  SELECT path, written_at, regexp_replace(body, ':\s*NaN', ': null', 'g') AS body FROM model_metadata
), v AS (
  SELECT body->>'$.model_version' AS model_version, written_at, body FROM d WHERE json_valid(body)
), latest AS (
  SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY written_at DESC) = 1
)
SELECT model_version,
  CAST(regexp_extract(model_version, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS snapshot_date,
  TRY_CAST(json_extract(body, '$.results.oot.auc') AS DOUBLE) AS oot_auc,
  TRY_CAST(json_extract(body, '$.results.oot.gini') AS DOUBLE) AS oot_gini,
  TRY_CAST(json_extract(body, '$.results.oot.ks') AS DOUBLE) AS oot_ks,
  TRY_CAST(json_extract(body, '$.results.oot.accuracy') AS DOUBLE) AS oot_accuracy,
  TRY_CAST(json_extract(body, '$.results.oot.precision') AS DOUBLE) AS oot_precision,
  TRY_CAST(json_extract(body, '$.results.oot.recall') AS DOUBLE) AS oot_recall,
  TRY_CAST(json_extract(body, '$.results.oot.f1') AS DOUBLE) AS oot_f1,
  CAST(TRY_STRPTIME(replace(json_extract_string(body, '$.training_window[0]'), '_', '-'), '%Y-%m-%d') AS DATE) AS window_start,
  CAST(TRY_STRPTIME(replace(json_extract_string(body, '$.training_window[#-1]'), '_', '-'), '%Y-%m-%d') AS DATE) AS window_end,
  TRY_STRPTIME(json_extract_string(body, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS registered_at,
  model_version = 'credit_model_2024-05-01' AS currently_deployed
FROM latest
