-- uses: features
SELECT track_id, seq, danceability, energy, valence, acousticness, tempo, loudness, source, records
FROM features
