-- uses: _feature_store
-- PSI of the categorical monitoring features against 2024-01.
, lc AS (
    SELECT 'Credit_Mix' AS variable, snapshot_date, CAST(Credit_Mix AS VARCHAR) AS value FROM feature_store
    UNION ALL SELECT 'Payment_of_Min_Amount' AS variable, snapshot_date, CAST(Payment_of_Min_Amount AS VARCHAR) AS value FROM feature_store
), cc AS (
  SELECT variable, snapshot_date, value, COUNT(*) AS n FROM lc WHERE value IS NOT NULL GROUP BY ALL
), ct AS (SELECT variable, snapshot_date, SUM(n) AS t FROM cc GROUP BY ALL),
cs AS (SELECT cc.variable, cc.snapshot_date, cc.value, n / t AS share FROM cc JOIN ct USING (variable, snapshot_date)),
later AS (SELECT DISTINCT variable, snapshot_date FROM lc WHERE snapshot_date > DATE '2024-01-01'),
cats AS (
  SELECT l.variable, l.snapshot_date, cs.value FROM later l JOIN cs ON cs.variable = l.variable AND cs.snapshot_date = l.snapshot_date
  UNION
  SELECT l.variable, l.snapshot_date, cs.value FROM later l JOIN cs ON cs.variable = l.variable AND cs.snapshot_date = DATE '2024-01-01'
), terms AS (
  SELECT k.variable, k.snapshot_date, COALESCE(a.share, 0) AS a, COALESCE(e.share, 0) AS e
  FROM cats k
  LEFT JOIN cs a ON a.variable = k.variable AND a.snapshot_date = k.snapshot_date AND a.value = k.value
  LEFT JOIN cs e ON e.variable = k.variable AND e.snapshot_date = DATE '2024-01-01' AND e.value = k.value
), psi_c AS (
  SELECT l.variable, l.snapshot_date AS curr_snapshot, DATE '2024-01-01' AS ref_snapshot,
    SUM((a - e) * ln((CASE WHEN a > 0 THEN a ELSE 1e-6 END) / (CASE WHEN e > 0 THEN e ELSE 1e-6 END))) AS psi
  FROM later l LEFT JOIN terms t ON t.variable = l.variable AND t.snapshot_date = l.snapshot_date
  GROUP BY l.variable, l.snapshot_date
)
SELECT * FROM psi_c
