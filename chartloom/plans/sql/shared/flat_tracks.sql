-- uses: collected
-- `->` gives SQL NULL for an absent field and JSON null for an explicit one.
SELECT
    collection_id, search_id, position,
    coalesce(item -> '$.id', '""') ->> '$' AS track_id,
    coalesce(item -> '$.name', '""') ->> '$' AS track_name,
    coalesce(array_to_string(item ->> '$.artists[*].name', ', '), '') AS artists,
    coalesce(array_to_string(item ->> '$.artists[*].id', ', '), '') AS artist_ids,
    coalesce(item -> '$.album.name', '""') ->> '$' AS album_name,
    coalesce(item -> '$.album.id', '""') ->> '$' AS album_id,
    coalesce(item -> '$.album.album_type', '""') ->> '$' AS album_type,
    coalesce(item -> '$.album.release_date', '""') ->> '$' AS release_date,
    (coalesce(item -> '$.duration_ms', '0') ->> '$')::BIGINT AS duration_ms,
    printf('%.1f', duration_ms / 1000)::DOUBLE AS duration_s,
    (coalesce(item -> '$.popularity', '0') ->> '$')::INT AS popularity,
    (coalesce(item -> '$.explicit', 'false') ->> '$')::BOOLEAN AS explicit,
    (coalesce(item -> '$.track_number', '0') ->> '$')::INT AS track_number,
    (coalesce(item -> '$.disc_number', '0') ->> '$')::INT AS disc_number,
    coalesce(item -> '$.external_ids.isrc', '""') ->> '$' AS isrc,
    coalesce(item -> '$.external_urls.web', '""') ->> '$' AS web_url,
    coalesce(item -> '$.preview_url', '""') ->> '$' AS preview_url,
    coalesce(item -> '$.uri', '""') ->> '$' AS uri
FROM collected
WHERE tries = 4 AND search_type = 'track' AND NOT is_null
