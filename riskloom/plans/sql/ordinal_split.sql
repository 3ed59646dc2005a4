-- uses: _training
SELECT feature_month, split FROM splits
