-- uses: feature_elements
SELECT id AS track_id, *, count(*) OVER (PARTITION BY id) AS records
FROM feature_elements
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, feature_pos DESC) = 1
