-- uses: track_versions
WITH RECURSIVE coded AS (
    SELECT DISTINCT track_id, nullif(translate(upper(isrc), '- ', ''), '') AS code
    FROM track_versions
), links AS (
    SELECT track_id, request_id AS other_id FROM track_versions
    UNION
    SELECT request_id, track_id FROM track_versions
    UNION
    SELECT a.track_id, b.track_id FROM coded a JOIN coded b USING (code)
), reached AS (
    SELECT track_id, track_id AS origin FROM links
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (track_id) WHERE origin < other_id
)
SELECT track_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY track_id
