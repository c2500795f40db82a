-- uses: track_artists
SELECT a.artist_id, b.artist_id AS partner_id, count(*) AS weight
FROM track_artists a JOIN track_artists b ON a.track_id = b.track_id AND a.artist_id <> b.artist_id
GROUP BY ALL
