-- uses: artist_versions
SELECT * FROM artist_versions WHERE is_current
