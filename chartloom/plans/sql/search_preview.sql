-- uses: flat_tracks
SELECT
    search_id, (row_number() OVER (PARTITION BY search_id ORDER BY position))::INT AS place,
    track_name, artists, album_name, popularity, duration_s
FROM flat_tracks
QUALIFY place <= 10
