-- uses: documents
SELECT
    id AS track_id, seq, request_id, received_at, is_current, doc,
    doc ->> '$.name' AS track_name,
    doc ->> '$.uri' AS uri,
    (doc ->> '$.duration_ms')::BIGINT AS duration_ms,
    (doc ->> '$.popularity')::INT AS popularity,
    (doc ->> '$.explicit')::BOOLEAN AS explicit,
    doc ->> '$.external_ids.isrc' AS isrc,
    doc ->> '$.album.id' AS album_id,
    doc ->> '$.album.name' AS album_name,
    doc ->> '$.album.album_type' AS album_type,
    doc ->> '$.album.release_date' AS release_date
FROM documents
WHERE kind = 'track'
