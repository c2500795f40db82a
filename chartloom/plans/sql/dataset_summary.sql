-- uses: dataset_tracks
SELECT
    collection_id, count(*) AS tracks, avg(popularity) AS mean_popularity,
    max(popularity) AS max_popularity, avg(duration_s) AS mean_duration_s
FROM dataset_tracks
GROUP BY ALL
