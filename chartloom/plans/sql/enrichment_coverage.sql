-- uses: entries, track_artists, artists, features
WITH flagged AS (
    SELECT
        *,
        track_id IN (SELECT track_id FROM tracks) AS has_track,
        track_id IN (SELECT request_id FROM track_versions WHERE request_id <> track_id) AS moved,
        track_id IN (
            SELECT track_id FROM track_artists LEFT JOIN artists USING (artist_id)
            GROUP BY ALL HAVING count(seq) = count(*)
        ) AS has_artists,
        track_id IN (SELECT track_id FROM features) AS has_features
    FROM entries
)
SELECT
    market, chart_date,
    count(*) AS entries,
    count(*) FILTER (has_track) AS with_track,
    count(*) FILTER (moved AND NOT has_track) AS relinked,
    count(*) FILTER (has_artists) AS with_artists,
    count(*) FILTER (has_features) AS with_features,
    count(*) FILTER (has_artists AND has_features) AS complete,
    coalesce(sum(streams) FILTER (has_artists AND has_features), 0) / nullif(sum(streams), 0)
        AS complete_share
FROM flagged
GROUP BY ALL
