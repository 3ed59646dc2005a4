-- Every distinct stored score with the loan's month-four outcome.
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
)
SELECT model_version, loan_id, Customer_ID, snapshot_date AS prediction_snapshot,
  CAST(snapshot_date + INTERVAL 4 MONTH AS DATE) AS label_snapshot, score AS prediction_score, label FROM x
