-- Stability of mean loan amount across each version's baseline score-decile bands, later months against the first.
WITH s AS (
  SELECT DISTINCT model_version, loan_id, prediction_score AS v,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM score_log
), amt AS (SELECT loan_id, MAX(loan_amt) AS amount FROM lms_loan_daily GROUP BY loan_id),
b AS (SELECT model_version, MIN(snapshot_date) AS ref FROM s GROUP BY model_version),
e AS (
  SELECT s.model_version, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM s JOIN b ON s.model_version = b.model_version AND s.snapshot_date = b.ref GROUP BY s.model_version
), banded AS (
  SELECT s.model_version, s.snapshot_date, b.ref, 1 + len(list_filter(e.edges, lambda x: x < s.v)) AS band, amt.amount
  FROM s JOIN b USING (model_version) JOIN e USING (model_version) LEFT JOIN amt USING (loan_id)
), means AS (
  SELECT model_version, snapshot_date, ref, band, AVG(amount) AS m FROM banded GROUP BY ALL
), shares AS (
  SELECT *, m / SUM(m) OVER (PARTITION BY model_version, snapshot_date) AS share FROM means
), months AS (SELECT DISTINCT model_version, snapshot_date, ref FROM shares WHERE snapshot_date > ref)
SELECT mo.model_version, mo.snapshot_date AS curr_snapshot, mo.ref AS ref_snapshot,
  SUM((c.share - e.share) * ln((c.share + 1e-6) / (e.share + 1e-6))) AS csi
FROM months mo
LEFT JOIN shares c ON c.model_version = mo.model_version AND c.snapshot_date = mo.snapshot_date
LEFT JOIN shares e ON e.model_version = c.model_version AND e.snapshot_date = e.ref AND e.band = c.band
GROUP BY mo.model_version, mo.snapshot_date, mo.ref
