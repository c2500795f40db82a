-- uses: page_attempts
SELECT
    collection_id, search_type, item ->> '$.id' AS item_id,
    min(seq) AS first_seq,
    first(search_id ORDER BY seq, n) AS search_id,
    first(item ->> '$.name' ORDER BY seq, n) AS item_name,
    count(*) AS sightings
FROM page_attempts, unnest(page -> '$.items[*]') WITH ORDINALITY AS listed(item, n)
WHERE good AND (item ->> '$.id') <> ''
GROUP BY ALL
