-- uses: entries, credits
WITH needed AS (
    SELECT 'track' AS kind, track_id AS id FROM entries
    UNION
    SELECT 'artist', artist_id FROM credits SEMI JOIN entries USING (track_id)
), asked AS (
    SELECT
        kind, request_id,
        count(*) AS attempts,
        arg_max_null(status, seq) AS last_status,
        bool_or(id <> request_id) AS moved
    FROM lookups
    GROUP BY ALL
)
SELECT
    n.kind, n.id,
    'https://api.music.example/v1/' || n.kind || 's/' || n.id AS url,
    coalesce(attempts, 0) AS attempts,
    last_status,
    CASE
        WHEN EXISTS (SELECT 1 FROM documents d WHERE d.kind = n.kind AND d.id = n.id)
            THEN 'resolved'
        WHEN last_status = 404 THEN 'not_found'
        WHEN moved THEN 'relinked'
        ELSE 'to_fetch'
    END AS state
FROM needed n LEFT JOIN asked a ON a.kind = n.kind AND a.request_id = n.id
