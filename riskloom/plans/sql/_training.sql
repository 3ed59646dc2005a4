-- uses: _feature_store
-- Shared definition of the training window as of 2024-12-01 and the joined training rows.
, lab AS (
  SELECT Customer_ID, loan_start_date, CAST(MAX(dpd_flag) AS INTEGER) AS label, snapshot_date
  FROM sl WHERE mob <= 4 AND loan_start_date + INTERVAL 4 MONTH <= snapshot_date
  GROUP BY Customer_ID, loan_start_date, snapshot_date
), aligned AS (
  SELECT f.m AS feature_month, CAST(f.m + INTERVAL 4 MONTH AS DATE) AS label_month
  FROM (SELECT DISTINCT snapshot_date AS m FROM feature_store) f
  WHERE CAST(f.m + INTERVAL 4 MONTH AS DATE) IN (SELECT snapshot_date FROM lab)
    AND f.m + INTERVAL 4 MONTH <= DATE '2024-12-01'
), win AS (
  SELECT feature_month, label_month, CAST(ROW_NUMBER() OVER (ORDER BY feature_month DESC) AS INTEGER) AS recency
  FROM aligned QUALIFY recency <= 9 AND COUNT(*) OVER () >= 9
), splits AS (
  SELECT feature_month, label_month, recency,
    CASE WHEN recency = 1 THEN 'oot' WHEN recency = 2 THEN 'test' WHEN recency = 3 THEN 'val' ELSE 'train' END AS split
  FROM win
), rows AS (
  SELECT fs.*, s.feature_month, s.label_month, s.split, lab.label
  FROM feature_store fs JOIN splits s ON fs.snapshot_date = s.feature_month
  JOIN lab ON lab.Customer_ID = fs.Customer_ID AND lab.loan_start_date = fs.loan_start_date
    AND lab.snapshot_date = s.label_month
)
