-- uses: documents
SELECT
    kind, seq, request_id, status,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status = 404 THEN 'not_found'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status <> 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        ELSE 'no_id'
    END AS reason,
    EXISTS (
        SELECT 1 FROM documents d
        WHERE d.kind = l.kind AND d.request_id = l.request_id AND d.seq > l.seq
    ) AS recovered
FROM lookups l
WHERE id IS NULL
