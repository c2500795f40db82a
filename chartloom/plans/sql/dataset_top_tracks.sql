-- uses: dataset_tracks
SELECT
    collection_id, (row_number() OVER by_popularity)::INT AS place,
    track_id, track_name, artists, popularity, release_date
FROM dataset_tracks
WHERE popularity IS NOT NULL
WINDOW by_popularity AS (PARTITION BY collection_id ORDER BY popularity DESC, search_id, position)
QUALIFY place <= 10
