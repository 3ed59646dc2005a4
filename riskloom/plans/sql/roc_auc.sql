-- Exact ROC AUC (ties half) per model version, pooled over months.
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
  SELECT model_version, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM x GROUP BY model_version, score
), cum AS (
  SELECT *, SUM(pos) OVER w AS cpos, SUM(neg) OVER w AS cneg,
    SUM(pos) OVER (PARTITION BY model_version) AS P, SUM(neg) OVER (PARTITION BY model_version) AS N
  FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT model_version, MAX(P) AS n_positive, MAX(N) AS n_negative,
    CASE WHEN MAX(P) > 0 AND MAX(N) > 0
         THEN SUM(pos * ((cneg - neg) + neg / 2.0)) / (MAX(P) * MAX(N)) END AS auc,
    CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN MAX(abs(cpos / P - cneg / N)) END AS ks
  FROM cum GROUP BY model_version
)
SELECT model_version, n_positive, n_negative, auc FROM m
