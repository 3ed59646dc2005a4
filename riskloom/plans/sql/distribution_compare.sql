-- uses: _feature_store
-- Baseline (2024-01) and latest-month histograms of the numeric monitoring features and category shares.
, cur AS (SELECT MAX(snapshot_date) AS c FROM feature_store),
tagged AS (
  SELECT *, CASE WHEN snapshot_date = DATE '2024-01-01' THEN 'baseline' ELSE 'current' END AS side
  FROM feature_store WHERE snapshot_date = DATE '2024-01-01' OR snapshot_date = (SELECT c FROM cur)
), lnum AS (
    SELECT 'Outstanding_Debt' AS variable, side, CAST(Outstanding_Debt AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'Interest_Rate' AS variable, side, CAST(Interest_Rate AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'avg_fe_5_L3M' AS variable, side, CAST(avg_fe_5_L3M AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'Delay_from_due_date' AS variable, side, CAST(Delay_from_due_date AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'Credit_Utilization_Ratio' AS variable, side, CAST(Credit_Utilization_Ratio AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'avg_fe_8_L3M' AS variable, side, CAST(avg_fe_8_L3M AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'avg_fe_4_L3M' AS variable, side, CAST(avg_fe_4_L3M AS DOUBLE) AS value FROM tagged
    UNION ALL SELECT 'avg_fe_10_L3M' AS variable, side, CAST(avg_fe_10_L3M AS DOUBLE) AS value FROM tagged
), rng AS (SELECT variable, MIN(value) AS lo, MAX(value) AS hi FROM lnum WHERE value IS NOT NULL GROUP BY variable),
bk AS (
  SELECT l.variable, l.side,
    CASE WHEN r.hi > r.lo THEN LEAST(CAST(floor((l.value - r.lo) / (r.hi - r.lo) * 20) AS INTEGER) + 1, 20) ELSE 1 END AS bucket
  FROM lnum l JOIN rng r USING (variable) WHERE l.value IS NOT NULL
), sides AS (SELECT DISTINCT variable, side FROM lnum),
nn AS (SELECT variable, side, COUNT(*) AS n FROM bk GROUP BY ALL),
grid AS (SELECT s.variable, s.side, b.bucket FROM sides s, (SELECT UNNEST(range(1, 21)) AS bucket) b),
hist AS (
  SELECT g.variable, g.side, CAST(g.bucket AS INTEGER) AS bucket, CAST(NULL AS VARCHAR) AS category,
    COALESCE(COUNT(bk.bucket) / NULLIF(MAX(nn.n), 0), 0.0) AS share
  FROM grid g LEFT JOIN bk ON bk.variable = g.variable AND bk.side = g.side AND bk.bucket = g.bucket
  LEFT JOIN nn ON nn.variable = g.variable AND nn.side = g.side
  GROUP BY g.variable, g.side, g.bucket
), lcat AS (
    SELECT 'Credit_Mix' AS variable, side, CAST(Credit_Mix AS VARCHAR) AS value FROM tagged
    UNION ALL SELECT 'Payment_of_Min_Amount' AS variable, side, CAST(Payment_of_Min_Amount AS VARCHAR) AS value FROM tagged
), cc AS (SELECT variable, side, value, COUNT(*) AS n FROM lcat WHERE value IS NOT NULL GROUP BY ALL),
ct AS (SELECT variable, side, SUM(n) AS t FROM cc GROUP BY ALL),
cats AS (SELECT DISTINCT variable, value FROM cc),
csides AS (SELECT DISTINCT variable, side FROM lcat),
cshare AS (
  SELECT s.variable, s.side, CAST(NULL AS INTEGER) AS bucket, k.value AS category,
    COALESCE(cc.n / ct.t, 0.0) AS share
  FROM csides s JOIN cats k USING (variable)
  LEFT JOIN cc ON cc.variable = s.variable AND cc.side = s.side AND cc.value = k.value
  LEFT JOIN ct ON ct.variable = s.variable AND ct.side = s.side
)
SELECT * FROM hist UNION ALL SELECT * FROM cshare
