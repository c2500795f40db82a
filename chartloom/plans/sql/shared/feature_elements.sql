SELECT
    seq, request_ids, received_at, element,
    (n - 1)::INT AS feature_pos,
    element ->> '$.id' AS id,
    (element ->> '$.danceability')::DOUBLE AS danceability,
    (element ->> '$.energy')::DOUBLE AS energy,
    (element ->> '$.valence')::DOUBLE AS valence,
    (element ->> '$.acousticness')::DOUBLE AS acousticness,
    (element ->> '$.tempo')::DOUBLE AS tempo,
    (element ->> '$.loudness')::DOUBLE AS loudness,
    element ->> '$.source' AS source
FROM
    feature_responses,
    unnest(try_cast(body AS JSON) -> '$.audio_features[*]') WITH ORDINALITY AS listed(element, n)
WHERE status = 200
