-- uses: _feature_store
-- Nine interpolated deciles of each numeric monitoring feature over 2023-05 to 2023-10.
, lbd AS (
    SELECT 'Outstanding_Debt' AS variable, snapshot_date, CAST(Outstanding_Debt AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Interest_Rate' AS variable, snapshot_date, CAST(Interest_Rate AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_5_L3M' AS variable, snapshot_date, CAST(avg_fe_5_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Delay_from_due_date' AS variable, snapshot_date, CAST(Delay_from_due_date AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'Credit_Utilization_Ratio' AS variable, snapshot_date, CAST(Credit_Utilization_Ratio AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_8_L3M' AS variable, snapshot_date, CAST(avg_fe_8_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_4_L3M' AS variable, snapshot_date, CAST(avg_fe_4_L3M AS DOUBLE) AS value FROM feature_store
    UNION ALL SELECT 'avg_fe_10_L3M' AS variable, snapshot_date, CAST(avg_fe_10_L3M AS DOUBLE) AS value FROM feature_store
)
SELECT v.variable, q.quantiles FROM (SELECT DISTINCT variable FROM lbd) v LEFT JOIN (
  SELECT variable, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS quantiles FROM lbd
  WHERE snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2023-10-01' AND value IS NOT NULL GROUP BY variable
) q USING (variable)
