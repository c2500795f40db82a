-- uses: feature_elements
SELECT * FROM feature_elements QUALIFY seq = max(seq) OVER (PARTITION BY id)
