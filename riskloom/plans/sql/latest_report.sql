-- Each version's most recent monitoring result.
WITH s AS (
  SELECT DISTINCT model_version, loan_id, Customer_ID, prediction_score,
    CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM score_log
), o AS (
  SELECT loan_id, CAST(MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS INTEGER) AS label
  FROM lms_loan_daily WHERE installment_num = 4 GROUP BY loan_id
), x AS (
  SELECT s.model_version, s.loan_id, s.Customer_ID, s.snapshot_date, s.prediction_score AS score, o.label
  FROM s JOIN o USING (loan_id)
), pts AS (
  SELECT model_version, snapshot_date, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM x GROUP BY model_version, snapshot_date, score
), cum AS (
  SELECT *, SUM(pos) OVER w AS cpos, SUM(neg) OVER w AS cneg,
    SUM(pos) OVER (PARTITION BY model_version, snapshot_date) AS P, SUM(neg) OVER (PARTITION BY model_version, snapshot_date) AS N
  FROM pts WINDOW w AS (PARTITION BY model_version, snapshot_date ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT model_version, snapshot_date, MAX(P) AS n_positive, MAX(N) AS n_negative,
    CASE WHEN MAX(P) > 0 AND MAX(N) > 0
         THEN SUM(pos * ((cneg - neg) + neg / 2.0)) / (MAX(P) * MAX(N)) END AS auc,
    CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN MAX(abs(cpos / P - cneg / N)) END AS ks
  FROM cum GROUP BY model_version, snapshot_date
), c AS (
  SELECT model_version, snapshot_date,
    COUNT(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
    COUNT(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
    COUNT(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
    COUNT(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
  FROM x GROUP BY model_version, snapshot_date
), cm AS (
  SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c
), cf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM cm
), perf AS (
  SELECT m.model_version, m.snapshot_date, m.n_positive + m.n_negative AS n_loans, m.n_positive,
    m.auc, 2 * m.auc - 1 AS gini, m.ks, cf.accuracy, cf.precision, cf.recall, cf.f1
  FROM m JOIN cf USING (model_version, snapshot_date)
), fl AS (
  SELECT *, COALESCE(auc < 0.70, false) AS auc_breach, COALESCE(gini < 0.50, false) AS gini_breach,
    COALESCE(ks < 0.40, false) AS ks_breach FROM perf
), br AS (
  SELECT a.*, a.auc_breach OR a.gini_breach OR (a.ks_breach AND COALESCE(p.ks_breach, false)) AS breach
  FROM fl a LEFT JOIN fl p ON p.model_version = a.model_version
    AND CAST(p.snapshot_date + INTERVAL 1 MONTH AS DATE) = a.snapshot_date
)
SELECT model_version, snapshot_date AS prediction_snapshot, CAST(snapshot_date + INTERVAL 4 MONTH AS DATE) AS label_snapshot,
  breach AS breach_flag FROM br
QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY snapshot_date DESC) = 1
