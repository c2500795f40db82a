-- uses: page_attempts
WITH RECURSIVE good_pages AS (
    SELECT * FROM page_attempts
    WHERE attempt = 1 AND good AND page_offset < least(max_items, 1000)
), walk AS (
    SELECT * FROM good_pages WHERE page_offset = 0
    UNION ALL
    SELECT p.* FROM walk w
    JOIN good_pages p ON p.search_id = w.search_id AND p.page_offset = w.page_offset + w.page_size
    WHERE w.has_next
)
SELECT
    search_id, (page_offset + n - 1)::INT AS position, page_offset,
    item ->> '$.id' AS item_id, item ->> '$.name' AS item_name
FROM walk, unnest(page -> '$.items[*]') WITH ORDINALITY AS listed(item, n)
WHERE n <= page_size AND page_offset + n <= max_items
