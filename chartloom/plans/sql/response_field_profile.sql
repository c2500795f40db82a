-- uses: documents, feature_elements
WITH objects AS (
    SELECT kind, received_at, doc FROM documents
    UNION ALL
    SELECT 'feature', received_at, element FROM feature_elements WHERE id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS object_count FROM objects
)
SELECT
    kind, member.key AS field,
    count(*) AS present,
    count(*) FILTER (member.type = 'NULL') AS explicit_nulls,
    max(object_count) - count(*) AS absent,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM counted, json_each(doc) AS member
GROUP BY ALL
