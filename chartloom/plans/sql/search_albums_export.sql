-- uses: collected
SELECT
    search_id, position,
    coalesce(item -> '$.id', '""') ->> '$' AS album_id,
    coalesce(item -> '$.name', '""') ->> '$' AS album_name,
    coalesce(item -> '$.album_type', '""') ->> '$' AS album_type,
    coalesce(array_to_string(item ->> '$.artists[*].name', ', '), '') AS artists,
    coalesce(item -> '$.release_date', '""') ->> '$' AS release_date,
    (coalesce(item -> '$.total_tracks', '0') ->> '$')::INT AS total_tracks,
    coalesce(item -> '$.external_urls.web', '""') ->> '$' AS web_url,
    coalesce(item -> '$.images[0].url', '""') ->> '$' AS image_url,
    coalesce(item -> '$.uri', '""') ->> '$' AS uri
FROM collected
WHERE tries = 4 AND search_type = 'album' AND NOT is_null
