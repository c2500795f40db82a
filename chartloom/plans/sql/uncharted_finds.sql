-- uses: collected, entries, track_artists
WITH sighted AS (
    SELECT
        lower(market) AS market, item_id AS track_id,
        first(item ORDER BY search_id, position) AS item,
        count(DISTINCT search_id) AS searches
    FROM collected
    WHERE tries = 4 AND search_type = 'track' AND item_id <> ''
    GROUP BY ALL
), charted AS (
    SELECT lower(market) AS market, track_id, min(rank) AS rank FROM entries GROUP BY ALL
), charted_artists AS (
    SELECT market, artist_id, min(rank) AS rank
    FROM charted JOIN track_artists USING (track_id)
    GROUP BY ALL
), candidates AS (
    SELECT *, unnest(item ->> '$.artists[*].id') AS artist_id
    FROM sighted ANTI JOIN charted USING (market, track_id)
)
SELECT
    market, track_id, item ->> '$.name' AS track_name, (item ->> '$.popularity')::INT AS popularity,
    count(DISTINCT artist_id) AS charted_artists, min(rank) AS best_artist_rank, searches
FROM candidates JOIN charted_artists USING (market, artist_id)
GROUP BY ALL
