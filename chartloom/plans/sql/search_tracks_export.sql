-- uses: flat_tracks
SELECT * EXCLUDE (collection_id) FROM flat_tracks
