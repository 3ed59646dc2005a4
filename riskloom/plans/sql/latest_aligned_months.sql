-- uses: _training
SELECT feature_month, label_month, recency FROM win
