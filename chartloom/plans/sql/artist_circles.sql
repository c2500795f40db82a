-- uses: partnerships
WITH RECURSIVE reached AS (
    SELECT artist_id, artist_id AS origin FROM track_artists
    UNION
    SELECT partner_id, origin FROM reached JOIN partnerships USING (artist_id)
    WHERE origin < partner_id
)
SELECT
    artist_id, min(origin) AS circle_id,
    count(*) OVER (PARTITION BY min(origin)) AS circle_size,
    (SELECT count(*) FROM partnerships p WHERE p.artist_id = r.artist_id) AS partners
FROM reached r
GROUP BY artist_id
