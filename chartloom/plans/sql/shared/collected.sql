-- uses: taken_pages
SELECT
    tries, search_id, collection_id, search_type, market, page_offset, seq, item,
    (held + n - 1)::INT AS position,
    json_type(item) = 'NULL' AS is_null,
    item ->> '$.id' AS item_id,
    item ->> '$.name' AS item_name
FROM taken_pages, unnest(page -> '$.items[*]') WITH ORDINALITY AS listed(item, n)
