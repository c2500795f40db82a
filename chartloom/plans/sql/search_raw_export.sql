-- uses: collected
SELECT search_id, position, search_type, page_offset, seq, is_null, item_id, item_name
FROM collected
WHERE tries = 4
