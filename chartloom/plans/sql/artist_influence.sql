-- uses: partnerships
WITH RECURSIVE nodes AS (
    SELECT
        artist_id, coalesce(sum(weight), 0)::BIGINT AS joint_credits, count(*) OVER () AS node_count
    FROM (SELECT DISTINCT artist_id FROM track_artists) LEFT JOIN partnerships USING (artist_id)
    GROUP BY artist_id
), flows AS (
    SELECT artist_id, partner_id, weight / joint_credits AS part, 0 AS to_everyone
    FROM partnerships JOIN nodes USING (artist_id)
    UNION ALL
    SELECT artist_id, artist_id, 0, (joint_credits = 0)::INT FROM nodes
), scores AS (
    SELECT 0 AS step, artist_id, node_count, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, partner_id, node_count,
        (0.15 + 0.85 * sum(sum(score * to_everyone)) OVER ()) / node_count
            + 0.85 * sum(score * part)
    FROM scores JOIN flows USING (artist_id)
    WHERE step < 20
    GROUP BY step, partner_id, node_count
)
SELECT artist_id, joint_credits, score AS influence
FROM scores JOIN nodes USING (artist_id)
WHERE step = 20
