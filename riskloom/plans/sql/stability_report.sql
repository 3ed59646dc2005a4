-- uses: _feature_store
-- PSI, CSI and tiers per monitored variable and month against 2024-01.
, ln AS (
    SELECT 'Outstanding_Debt' AS variable, snapshot_date, CAST(Outstanding_Debt AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Interest_Rate' AS variable, snapshot_date, CAST(Interest_Rate AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_5_L3M' AS variable, snapshot_date, CAST(avg_fe_5_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Delay_from_due_date' AS variable, snapshot_date, CAST(Delay_from_due_date AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Credit_Utilization_Ratio' AS variable, snapshot_date, CAST(Credit_Utilization_Ratio AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_8_L3M' AS variable, snapshot_date, CAST(avg_fe_8_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_4_L3M' AS variable, snapshot_date, CAST(avg_fe_4_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_10_L3M' AS variable, snapshot_date, CAST(avg_fe_10_L3M AS DOUBLE) AS value FROM feature_store
), edges AS (
  SELECT variable, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM ln WHERE snapshot_date = DATE '2024-01-01' AND value IS NOT NULL GROUP BY variable
), vars AS (SELECT DISTINCT variable FROM ln),
binned AS (
  SELECT ln.variable, ln.snapshot_date,
    CASE WHEN value IS NULL OR e IS NULL THEN 10 ELSE 1 + len(list_filter(e, lambda x: x < value)) END AS bin
  FROM ln JOIN vars USING (variable) LEFT JOIN edges USING (variable)
  WHERE ln.snapshot_date >= DATE '2024-01-01'
), cnt AS (SELECT variable, snapshot_date, bin, COUNT(*) AS n FROM binned GROUP BY ALL),
tot AS (SELECT variable, snapshot_date, SUM(n) AS t FROM cnt GROUP BY ALL),
grid AS (SELECT t.variable, t.snapshot_date, t.t, b.bin FROM tot t, (SELECT UNNEST(range(1, 11)) AS bin) b),
sh AS (
  SELECT g.variable, g.snapshot_date, g.bin, COALESCE(c.n, 0) / g.t AS share
  FROM grid g LEFT JOIN cnt c USING (variable, snapshot_date, bin)
), psi_n AS (
  SELECT cur.variable, cur.snapshot_date AS curr_snapshot, DATE '2024-01-01' AS ref_snapshot,
    SUM((cur.share - base.share) * ln((cur.share + 1e-6) / (base.share + 1e-6))) AS psi
  FROM sh cur JOIN sh base ON base.variable = cur.variable AND base.snapshot_date = DATE '2024-01-01' AND base.bin = cur.bin
  WHERE cur.snapshot_date > DATE '2024-01-01'
  GROUP BY cur.variable, cur.snapshot_date
), lm AS (
    SELECT 'Outstanding_Debt' AS variable, snapshot_date, CAST(Outstanding_Debt AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Interest_Rate' AS variable, snapshot_date, CAST(Interest_Rate AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_5_L3M' AS variable, snapshot_date, CAST(avg_fe_5_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Delay_from_due_date' AS variable, snapshot_date, CAST(Delay_from_due_date AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Credit_Utilization_Ratio' AS variable, snapshot_date, CAST(Credit_Utilization_Ratio AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_8_L3M' AS variable, snapshot_date, CAST(avg_fe_8_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_4_L3M' AS variable, snapshot_date, CAST(avg_fe_4_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_10_L3M' AS variable, snapshot_date, CAST(avg_fe_10_L3M AS DOUBLE) AS value FROM feature_store
), st AS (
  SELECT variable, snapshot_date, AVG(value) AS m, STDDEV_POP(value) AS s FROM lm
  WHERE snapshot_date >= DATE '2024-01-01' GROUP BY ALL
), shift AS (
  SELECT c.variable, c.snapshot_date AS curr_snapshot, DATE '2024-01-01' AS ref_snapshot,
    abs(c.m - b.m) / (b.s + 1e-6) AS csi
  FROM st c LEFT JOIN st b ON b.variable = c.variable AND b.snapshot_date = DATE '2024-01-01'
  WHERE c.snapshot_date > DATE '2024-01-01'
), lc AS (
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
SELECT p.variable, 'numeric' AS type, p.curr_snapshot, p.ref_snapshot, p.psi, s.csi,
  CASE WHEN p.psi < 0.10 THEN 'Stable' WHEN p.psi < 0.25 THEN 'Moderate' ELSE 'Significant' END AS psi_category, CASE WHEN s.csi < 0.10 THEN 'Stable' WHEN s.csi < 0.25 THEN 'Moderate' ELSE 'Significant' END AS csi_category
FROM psi_n p LEFT JOIN shift s USING (variable, curr_snapshot)
UNION ALL
SELECT variable, 'categorical', curr_snapshot, ref_snapshot, psi, abs(psi), CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi < 0.25 THEN 'Moderate' ELSE 'Significant' END, CASE WHEN abs(psi) < 0.10 THEN 'Stable' WHEN abs(psi) < 0.25 THEN 'Moderate' ELSE 'Significant' END FROM psi_c
