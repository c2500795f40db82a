-- uses: entries, tracks, track_artists, artists
WITH reached AS (
    SELECT 'track' AS dimension, track_id AS member_id, t.track_name AS name, seq, e.*
    FROM entries e LEFT JOIN tracks t USING (track_id)
    UNION ALL
    SELECT 'album', album_id, album_name, seq, e.*
    FROM entries e JOIN tracks USING (track_id)
    WHERE album_id <> ''
    UNION ALL
    SELECT 'artist', artist_id, artist_name, seq, e.*
    FROM entries e JOIN track_artists USING (track_id) LEFT JOIN artists USING (artist_id)
)
SELECT
    dimension, member_id,
    first(name ORDER BY seq DESC) AS name,
    max(seq) IS NULL AS inferred,
    count(*) AS entries,
    count(DISTINCT track_id) AS tracks,
    count(DISTINCT market) AS markets,
    min(chart_date) AS first_date,
    coalesce(sum(streams), 0)::BIGINT AS streams
FROM reached
GROUP BY dimension, member_id
