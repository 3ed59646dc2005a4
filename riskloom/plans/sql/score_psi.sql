-- PSI of each version's scores, every later month against its first scored month.
WITH s AS (
  SELECT DISTINCT model_version, loan_id, prediction_score AS v,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM score_log
), b AS (SELECT model_version, MIN(snapshot_date) AS ref FROM s GROUP BY model_version),
e AS (
  SELECT s.model_version, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM s JOIN b ON s.model_version = b.model_version AND s.snapshot_date = b.ref GROUP BY s.model_version
), binned AS (
  SELECT s.model_version, s.snapshot_date, b.ref,
    1 + len(list_filter(e.edges, lambda x: x < s.v)) AS bin
  FROM s JOIN b USING (model_version) JOIN e USING (model_version)
), cnt AS (
  SELECT model_version, snapshot_date, ref, bin, COUNT(*) AS n FROM binned GROUP BY ALL
), tot AS (SELECT model_version, snapshot_date, SUM(n) AS t FROM cnt GROUP BY ALL),
bins AS (SELECT UNNEST(range(1, 11)) AS bin),
grid AS (
  SELECT DISTINCT c.model_version, c.snapshot_date, c.ref, bins.bin FROM cnt c, bins
), shares AS (
  SELECT g.model_version, g.snapshot_date, g.ref, g.bin, COALESCE(c.n, 0) / t.t AS share
  FROM grid g JOIN tot t USING (model_version, snapshot_date)
  LEFT JOIN cnt c USING (model_version, snapshot_date, bin)
)
SELECT cur.model_version, cur.snapshot_date AS curr_snapshot, cur.ref AS ref_snapshot,
  SUM((cur.share - base.share) * ln((cur.share + 1e-6) / (base.share + 1e-6))) AS psi
FROM shares cur JOIN shares base ON base.model_version = cur.model_version AND base.snapshot_date = base.ref
  AND base.bin = cur.bin
WHERE cur.snapshot_date > cur.ref
GROUP BY cur.model_version, cur.snapshot_date, cur.ref
