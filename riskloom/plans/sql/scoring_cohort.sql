-- uses: _feature_store
-- Feature-store rows of loans starting in each month.
SELECT Customer_ID, loan_start_date, snapshot_date FROM feature_store
