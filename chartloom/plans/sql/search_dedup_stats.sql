-- uses: collected
WITH sightings AS (
    SELECT
        *, min(search_id) OVER (PARTITION BY collection_id, search_type, item_id) AS first_search
    FROM collected
    WHERE tries = 4
)
SELECT
    search_id, s.collection_id, s.search_type,
    count(position) AS items,
    count(DISTINCT nullif(item_id, '')) FILTER (first_search = search_id) AS new_items,
    items - new_items AS duplicates,
    (sum(new_items) OVER (PARTITION BY s.collection_id, s.search_type ORDER BY search_id))::BIGINT
        AS unique_total
FROM search_requests s LEFT JOIN sightings USING (search_id)
GROUP BY search_id, s.collection_id, s.search_type
