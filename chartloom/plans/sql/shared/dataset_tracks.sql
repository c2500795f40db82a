-- uses: flat_tracks
SELECT * EXCLUDE (search_id, position), search_id, position
FROM flat_tracks
WHERE track_id <> ''
QUALIFY row_number() OVER (PARTITION BY collection_id, track_id ORDER BY search_id, position) = 1
