WITH responses AS (
    SELECT 'track' AS kind, status, received_at FROM track_responses
    UNION ALL SELECT 'artist', status, received_at FROM artist_responses
    UNION ALL SELECT 'feature', status, received_at FROM feature_responses
    UNION ALL SELECT 'search', status, received_at FROM search_responses
)
SELECT
    kind, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) - count(status) AS no_answer,
    count(*) FILTER (status NOT IN (200, 404, 429)) AS other_errors,
    5 * (rate_limited + no_answer + other_errors) > attempts AS alert
FROM responses
GROUP BY kind, hour_start
