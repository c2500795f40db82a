-- uses: page_attempts
-- The pages that a client asks for, one by one, when it tries each page `tries` times.
WITH RECURSIVE taken AS (
    SELECT tries, search_id, page_offset, page_size, max_items, item_count, has_next, seq
    FROM page_attempts JOIN (VALUES (1), (4)) AS clients(tries) ON attempt <= tries
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY tries, search_id, page_offset ORDER BY seq) = 1
), walk AS (
    SELECT unnest([1, 4]) AS tries, search_id, 0 AS page_offset, 1 AS page_no, 0::BIGINT AS held
    FROM search_requests
    WHERE max_items > 0
    UNION ALL
    SELECT tries, search_id, page_offset + page_size, page_no + 1, held + item_count
    FROM walk JOIN taken USING (tries, search_id, page_offset)
    WHERE has_next AND held + item_count < max_items
)
SELECT walk.*, seq AS taken_seq FROM walk LEFT JOIN taken USING (tries, search_id, page_offset)
