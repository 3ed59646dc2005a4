-- uses: _training
SELECT Customer_ID, loan_start_date, feature_month, label_month, split, label FROM rows
