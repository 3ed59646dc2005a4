-- Per-split metrics and CV AUC of each valid candidate document (copies once, NaN as null).
WITH d AS (
  SELECT DISTINCT path, written_at, regexp_replace(body, ':\s*NaN', ': null', 'g') AS body FROM model_metadata
), v AS (SELECT * FROM d WHERE json_valid(body)),
sp AS (SELECT UNNEST(['train', 'val', 'test', 'oot']) AS split)
SELECT body->>'$.model_version' AS model_version, path, written_at, split,
  TRY_CAST(json_extract(body, '$.results.' || split || '.auc') AS DOUBLE) AS auc,
  TRY_CAST(json_extract(body, '$.results.' || split || '.gini') AS DOUBLE) AS gini,
  TRY_CAST(json_extract(body, '$.results.' || split || '.ks') AS DOUBLE) AS ks,
  TRY_CAST(json_extract(body, '$.results.' || split || '.accuracy') AS DOUBLE) AS accuracy,
  TRY_CAST(json_extract(body, '$.results.' || split || '.precision') AS DOUBLE) AS precision,
  TRY_CAST(json_extract(body, '$.results.' || split || '.recall') AS DOUBLE) AS recall,
  TRY_CAST(json_extract(body, '$.results.' || split || '.f1') AS DOUBLE) AS f1,
  TRY_CAST(json_extract(body, '$.cv_auc') AS DOUBLE) AS cv_auc
FROM v, sp
