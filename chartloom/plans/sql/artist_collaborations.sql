-- uses: entries, track_artists
SELECT
    a.artist_id AS artist_a, b.artist_id AS artist_b,
    count(DISTINCT track_id) AS tracks, count(DISTINCT market) AS markets, count(*) AS entries,
    coalesce(sum(streams), 0)::BIGINT AS streams,
    min(rank) AS best_rank, min(chart_date) AS first_date
FROM entries JOIN track_artists a USING (track_id) JOIN track_artists b USING (track_id)
WHERE a.artist_id < b.artist_id
GROUP BY ALL
