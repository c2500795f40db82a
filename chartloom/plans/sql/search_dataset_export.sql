-- uses: dataset_tracks
SELECT * FROM dataset_tracks
