-- uses: documents
SELECT
    id AS artist_id, seq, received_at, is_current, doc,
    doc ->> '$.name' AS artist_name,
    (doc ->> '$.followers.total')::BIGINT AS followers,
    (doc ->> '$.popularity')::INT AS popularity,
    doc ->> '$.genres[*]' AS genre_list,
    coalesce(array_to_string(doc ->> '$.genres[*]', ', '), '') AS genres
FROM documents
WHERE kind = 'artist'
