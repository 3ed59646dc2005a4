-- AUC of two versions on the loans both scored, per month.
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
  WHERE s.model_version IN ('credit_model_2024-05-01', 'credit_model_2024-04-01')
), shared AS (
  SELECT snapshot_date, loan_id FROM x GROUP BY ALL HAVING COUNT(DISTINCT model_version) = 2
), y AS (SELECT x.* FROM x JOIN shared USING (snapshot_date, loan_id)), pts AS (
  SELECT model_version, snapshot_date, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM y GROUP BY model_version, snapshot_date, score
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
), a AS (
  SELECT snapshot_date, n_positive + n_negative AS n_loans, auc AS auc_a FROM m WHERE model_version = 'credit_model_2024-05-01'
), b AS (
  SELECT snapshot_date, auc AS auc_b FROM m WHERE model_version = 'credit_model_2024-04-01'
), months AS (
  SELECT snapshot_date FROM s WHERE model_version IN ('credit_model_2024-05-01', 'credit_model_2024-04-01')
  GROUP BY snapshot_date HAVING COUNT(DISTINCT model_version) = 2
)
SELECT snapshot_date, COALESCE(n_loans, 0) AS n_loans, auc_a, auc_b, auc_a - auc_b AS diff,
  CASE WHEN auc_a - auc_b IS NULL THEN NULL WHEN auc_a > auc_b THEN 'a' WHEN auc_a < auc_b THEN 'b' ELSE 'tie' END AS better
FROM months LEFT JOIN a USING (snapshot_date) LEFT JOIN b USING (snapshot_date)
