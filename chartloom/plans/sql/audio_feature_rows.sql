-- uses: feature_elements
SELECT
    seq, feature_pos, id, danceability, energy, valence, acousticness, tempo, loudness, source,
    coalesce(list_contains(string_split(request_ids, ','), id), false) AS was_requested
FROM feature_elements
WHERE json_type(element) <> 'NULL'
