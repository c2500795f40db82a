-- uses: taken_pages
WITH last_searches AS (
    SELECT collection_id, query_text, search_type, max(search_id) AS search_id
    FROM search_requests
    GROUP BY ALL
)
SELECT
    s.*,
    coalesce(sum(item_count), 0)::BIGINT AS collected,
    coalesce(arg_max(total, page_no), 0) AS total_available
FROM last_searches s LEFT JOIN taken_pages p ON p.search_id = s.search_id AND tries = 1
GROUP BY ALL
