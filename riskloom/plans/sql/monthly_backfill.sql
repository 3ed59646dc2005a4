-- uses: _feature_store
-- Feature and label rows per month of 2023-01 to 2024-12.
, lab AS (
  SELECT snapshot_date, COUNT(*) AS n FROM (
    SELECT Customer_ID, loan_start_date, snapshot_date FROM sl
    WHERE mob <= 4 AND loan_start_date + INTERVAL 4 MONTH <= snapshot_date
    GROUP BY Customer_ID, loan_start_date, snapshot_date) GROUP BY snapshot_date
), fsn AS (SELECT snapshot_date, COUNT(*) AS n FROM feature_store GROUP BY snapshot_date),
months AS (SELECT CAST(UNNEST(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date)
SELECT m.snapshot_date, COALESCE(f.n, 0) AS feature_rows, COALESCE(l.n, 0) AS label_rows
FROM months m LEFT JOIN fsn f USING (snapshot_date) LEFT JOIN lab l USING (snapshot_date)
