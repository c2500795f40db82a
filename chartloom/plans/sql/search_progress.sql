-- uses: taken_pages
SELECT
    search_id, page_no AS batch_no,
    held + item_count AS items_so_far,
    least(max_items, total) AS target,
    CASE WHEN target > 0 THEN items_so_far / target * 100 ELSE 100 END AS percent,
    (items_so_far + 49) // 50 AS pages_of_50
FROM taken_pages
WHERE tries = 4
