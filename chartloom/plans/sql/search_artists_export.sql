-- uses: collected
SELECT
    search_id, position,
    coalesce(item -> '$.id', '""') ->> '$' AS artist_id,
    coalesce(item -> '$.name', '""') ->> '$' AS artist_name,
    coalesce(array_to_string(item ->> '$.genres[*]', ', '), '') AS genres,
    (coalesce(item -> '$.followers.total', '0') ->> '$')::BIGINT AS followers,
    (coalesce(item -> '$.popularity', '0') ->> '$')::INT AS popularity,
    coalesce(item -> '$.external_urls.web', '""') ->> '$' AS web_url,
    coalesce(item -> '$.images[0].url', '""') ->> '$' AS image_url,
    coalesce(item -> '$.uri', '""') ->> '$' AS uri
FROM collected
WHERE tries = 4 AND search_type = 'artist' AND NOT is_null
