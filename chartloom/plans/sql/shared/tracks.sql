-- uses: track_versions
SELECT * FROM track_versions WHERE is_current
