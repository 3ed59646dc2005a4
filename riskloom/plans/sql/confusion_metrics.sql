-- Confusion counts and rates at score > 0.5 per version and month.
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
)
SELECT model_version, snapshot_date, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM cf
