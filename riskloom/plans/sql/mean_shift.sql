-- uses: _feature_store
-- Standardized mean shift of the numeric monitoring features against 2024-01.
, lm AS (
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
)
SELECT * FROM shift
