-- Predicted and observed default rates by score band, with the defaults that higher bands capture.
WITH s AS (SELECT DISTINCT model_version, loan_id, prediction_score FROM score_log),
o AS (
  SELECT loan_id, MAX(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS label
  FROM lms_loan_daily WHERE installment_num = 4 GROUP BY loan_id
), bands AS (
  SELECT model_version, prediction_score, label,
    CASE WHEN prediction_score < 0.1 THEN 0 WHEN prediction_score < 0.2 THEN 1 WHEN prediction_score < 0.3 THEN 2
         WHEN prediction_score < 0.4 THEN 3 WHEN prediction_score < 0.5 THEN 4 WHEN prediction_score < 0.6 THEN 5
         WHEN prediction_score < 0.7 THEN 6 WHEN prediction_score < 0.8 THEN 7 WHEN prediction_score < 0.9 THEN 8
         ELSE 9 END AS band
  FROM s JOIN o USING (loan_id)
), counts AS (
  SELECT model_version, band, COUNT(*) AS n_loans, CAST(SUM(label) AS BIGINT) AS n_defaults, AVG(prediction_score) AS mean_score
  FROM bands GROUP BY ALL
)
SELECT c.*, n_defaults / n_loans AS default_rate,
  (SELECT SUM(n_defaults) FROM counts h WHERE h.model_version = c.model_version AND h.band >= c.band)
    / NULLIF((SELECT SUM(n_defaults) FROM counts h WHERE h.model_version = c.model_version), 0) AS captured
FROM counts c
