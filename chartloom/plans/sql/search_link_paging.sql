-- uses: collected
SELECT search_id, position, page_offset, item_id, item_name FROM collected WHERE tries = 1
