-- uses: documents, collected, entries
WITH records AS (
    SELECT kind, id, 'lookup' AS origin, NULL::BIGINT AS search_id, 0 AS position, doc
    FROM documents
    WHERE is_current
    UNION ALL
    SELECT search_type, item_id, 'search', search_id, position, item
    FROM collected
    WHERE tries = 4 AND search_type IN ('track', 'artist')
), winners AS (
    SELECT *, count(search_id) OVER (PARTITION BY kind, id) AS sightings
    FROM records
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY origin, search_id, position) = 1
), hits AS (
    SELECT * FROM winners WHERE kind = 'track' AND id IN (SELECT track_id FROM entries)
), charted AS (
    SELECT kind, id FROM hits
    UNION
    SELECT 'artist', unnest(doc ->> '$.artists[*].id') FROM hits
)
SELECT
    kind, id, origin, search_id,
    doc ->> '$.name' AS name,
    (doc ->> '$.popularity')::INT AS popularity,
    sightings,
    c.id IS NOT NULL AS charted
FROM winners LEFT JOIN charted c USING (kind, id)
