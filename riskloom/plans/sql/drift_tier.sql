-- uses: _feature_store
-- Numeric PSI with its drift tier.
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
)
SELECT variable, curr_snapshot, psi, CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi < 0.25 THEN 'Moderate' ELSE 'Significant' END AS tier FROM psi_n
