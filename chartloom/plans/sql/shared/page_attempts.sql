SELECT
    * EXCLUDE (body),
    least(greatest(batch_size, 1), 50) AS page_size,
    row_number() OVER (PARTITION BY search_id, page_offset ORDER BY seq) AS attempt,
    json_extract(try_cast(body AS JSON), '/' || search_type || 's') AS page,
    coalesce(status = 200 AND json_type(page, '$.items') = 'ARRAY', false) AS good,
    json_array_length(page, '$.items')::BIGINT AS item_count,
    (page ->> '$.next') IS NOT NULL AS has_next,
    coalesce((page ->> '$.total')::BIGINT, 0) AS total
FROM search_responses JOIN search_requests USING (search_id)
