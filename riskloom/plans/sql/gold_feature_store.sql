-- uses: _feature_store
SELECT * FROM feature_store
