-- uses: last_feature_batches
SELECT DISTINCT
    market, chart_date, rank, id AS track_id, artist_names, track_name, r.source AS source_x,
    peak_rank, previous_rank, weeks_on_chart, streams, feature_pos, id, danceability, energy,
    valence, acousticness, tempo, loudness, f.source AS source_y
FROM chart_rows r JOIN last_feature_batches f ON id = split_part(uri, ':', -1)
