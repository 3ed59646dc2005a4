-- uses: _feature_store
-- Drift of each scored month against the last training month of the version that scored it.
, docs AS (
  SELECT model_version, written_at, body FROM model_metadata WHERE json_valid(regexp_replace(body, ':\s*NaN\b', ': null', 'g'))
), windows AS (
  SELECT model_version, CAST(replace(json_extract_string(regexp_replace(arg_max(body, written_at), ':\s*NaN\b', ': null', 'g'),
    '$.training_window[#-1]'), '_', '-') AS DATE) AS ref
  FROM docs GROUP BY model_version
), pairs AS (
  SELECT DISTINCT s.model_version, CAST(TRY_STRPTIME(s.snapshot_date, '%Y-%m-%d') AS DATE) AS cur, w.ref
  FROM score_log s JOIN windows w USING (model_version) WHERE w.ref IS NOT NULL
), months AS (SELECT DISTINCT snapshot_date FROM feature_store),
used AS (
  SELECT * FROM pairs WHERE cur IN (SELECT snapshot_date FROM months) AND ref IN (SELECT snapshot_date FROM months)
), nums AS (
  UNPIVOT (SELECT snapshot_date, CAST(Outstanding_Debt AS DOUBLE) AS Outstanding_Debt, CAST(Interest_Rate AS DOUBLE) AS Interest_Rate,
      CAST(avg_fe_5_L3M AS DOUBLE) AS avg_fe_5_L3M, CAST(Delay_from_due_date AS DOUBLE) AS Delay_from_due_date,
      CAST(Credit_Utilization_Ratio AS DOUBLE) AS Credit_Utilization_Ratio, CAST(avg_fe_8_L3M AS DOUBLE) AS avg_fe_8_L3M,
      CAST(avg_fe_4_L3M AS DOUBLE) AS avg_fe_4_L3M, CAST(avg_fe_10_L3M AS DOUBLE) AS avg_fe_10_L3M FROM feature_store)
  ON COLUMNS(* EXCLUDE snapshot_date) INTO NAME variable VALUE value
), n_all AS (SELECT snapshot_date, COUNT(*) AS n FROM feature_store GROUP BY ALL),
stats AS (
  SELECT variable, snapshot_date, AVG(value) AS mean, STDDEV_POP(value) AS std, COUNT(value) AS n_known,
    quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM nums GROUP BY ALL
), compared AS (SELECT ref, cur AS month FROM used UNION SELECT ref, ref FROM used),
known_bins AS (
  SELECT c.ref, c.month, m.variable, 1 + len(list_filter(e.edges, lambda x: x < m.value)) AS bin
  FROM compared c JOIN nums m ON m.snapshot_date = c.month
  JOIN stats e ON e.variable = m.variable AND e.snapshot_date = c.ref
), in_bins AS (SELECT ref, month, variable, bin, COUNT(*) AS n FROM known_bins GROUP BY ALL),
grid AS (
  SELECT c.ref, c.month, v.variable, b.bin FROM compared c, (SELECT DISTINCT variable FROM nums) v,
    (SELECT UNNEST(range(1, 11)) AS bin) b
), shares AS (
  -- Rows without a value count in the top bin.
  SELECT g.*, (COALESCE(i.n, 0) + CASE WHEN g.bin = 10 THEN a.n - COALESCE(s.n_known, 0) ELSE 0 END) / a.n AS share
  FROM grid g JOIN n_all a ON a.snapshot_date = g.month
  LEFT JOIN in_bins i ON i.ref = g.ref AND i.month = g.month AND i.variable = g.variable AND i.bin = g.bin
  LEFT JOIN stats s ON s.variable = g.variable AND s.snapshot_date = g.month
), numeric_drift AS (
  SELECT u.model_version, u.cur, u.ref, c.variable, SUM((c.share - b.share) * ln((c.share + 1e-6) / (b.share + 1e-6))) AS psi
  FROM used u JOIN shares c ON c.ref = u.ref AND c.month = u.cur
  JOIN shares b ON b.ref = u.ref AND b.month = u.ref AND b.variable = c.variable AND b.bin = c.bin
  GROUP BY u.model_version, u.cur, u.ref, c.variable
), cats AS (
  SELECT snapshot_date, 'Credit_Mix' AS variable, Credit_Mix AS value FROM feature_store WHERE Credit_Mix IS NOT NULL
  UNION ALL SELECT snapshot_date, 'Payment_of_Min_Amount', Payment_of_Min_Amount FROM feature_store WHERE Payment_of_Min_Amount IS NOT NULL
), cat_shares AS (
  SELECT snapshot_date, variable, value, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY snapshot_date, variable) AS share
  FROM cats GROUP BY snapshot_date, variable, value
), cat_pairs AS (
  SELECT DISTINCT u.*, c.variable, c.value FROM used u JOIN cat_shares c ON c.snapshot_date IN (u.cur, u.ref)
), cat_drift AS (
  SELECT p.model_version, p.cur, p.ref, p.variable, SUM((COALESCE(a.share, 0) - COALESCE(e.share, 0))
    * ln(COALESCE(a.share, 1e-6) / COALESCE(e.share, 1e-6))) AS psi
  FROM cat_pairs p LEFT JOIN cat_shares a ON a.snapshot_date = p.cur AND a.variable = p.variable AND a.value = p.value
  LEFT JOIN cat_shares e ON e.snapshot_date = p.ref AND e.variable = p.variable AND e.value = p.value
  GROUP BY p.model_version, p.cur, p.ref, p.variable
), both_kinds AS (
  SELECT d.model_version, d.cur, d.variable, 'numeric' AS type, d.ref, d.psi, abs(c.mean - b.mean) / (b.std + 1e-6) AS csi
  FROM numeric_drift d JOIN stats c ON c.variable = d.variable AND c.snapshot_date = d.cur
  JOIN stats b ON b.variable = d.variable AND b.snapshot_date = d.ref
  UNION ALL SELECT model_version, cur, variable, 'categorical', ref, psi, abs(psi) FROM cat_drift
)
SELECT model_version, cur AS curr_snapshot, variable, type, ref AS ref_snapshot, psi, csi,
  CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi < 0.25 THEN 'Moderate' ELSE 'Significant' END AS psi_category,
  CASE WHEN csi < 0.10 THEN 'Stable' WHEN csi < 0.25 THEN 'Moderate' ELSE 'Significant' END AS csi_category
FROM both_kinds
