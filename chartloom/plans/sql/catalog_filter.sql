-- uses: entries, credits, artists
WITH credited AS (
    SELECT
        track_id,
        list(DISTINCT artist_id) AS artist_ids,
        list(lower(credit_name)) AS names,
        list_transform(flatten(list(genre_list)), lambda g: lower(g)) AS genre_list
    FROM credits LEFT JOIN artists USING (artist_id)
    GROUP BY track_id
), listed AS (
    SELECT DISTINCT lower(market) AS market, track_id FROM entries
), matches AS (
    SELECT
        search_id, search_type, track_id,
        unnest(
            CASE search_type
                WHEN 'track' THEN [track_id] WHEN 'album' THEN [album_id]
                WHEN 'artist' THEN artist_ids
            END
        ) AS item_id
    FROM search_requests s
    JOIN listed l ON l.market = lower(s.market)
    JOIN tracks t USING (track_id)
    LEFT JOIN credited USING (track_id)
    WHERE (s.track IS NULL OR contains(lower(track_name), lower(s.track)))
        AND (s.album IS NULL OR contains(lower(album_name), lower(s.album)))
        AND (s.artist IS NULL OR list_bool_or([contains(n, lower(s.artist)) FOR n IN names]))
        AND (s.genre IS NULL OR list_contains(genre_list, lower(s.genre)))
        AND (s.isrc IS NULL OR lower(t.isrc) = lower(s.isrc))
        AND (year_from IS NULL
            OR try_cast(regexp_extract(release_date, '^\d{4}') AS INT) >= year_from)
        AND (year_to IS NULL OR try_cast(regexp_extract(release_date, '^\d{4}') AS INT) <= year_to)
)
SELECT search_id, item_id, search_type, count(DISTINCT track_id) AS matching_tracks
FROM matches
WHERE item_id <> ''
GROUP BY ALL
