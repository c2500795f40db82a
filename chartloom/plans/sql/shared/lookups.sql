WITH responses AS (
    SELECT 'track' AS kind, * FROM track_responses
    UNION ALL
    SELECT 'artist', * FROM artist_responses
)
SELECT *, CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS doc, doc ->> '$.id' AS id
FROM responses
