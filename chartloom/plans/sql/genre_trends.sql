-- uses: entries, track_artists, artists
WITH track_genres AS (
    SELECT DISTINCT track_id, lower(trim(tag, ' ')) AS genre
    FROM track_artists JOIN artists USING (artist_id), unnest(genre_list) AS tags(tag)
    WHERE trim(tag, ' ') <> ''
), totalled AS (
    SELECT *, sum(streams) OVER (PARTITION BY chart_date) AS week_streams FROM entries
), weekly AS (
    SELECT
        chart_date, coalesce(genre, '') AS genre,
        count(*) AS entries, count(DISTINCT track_id) AS tracks, count(DISTINCT market) AS markets,
        coalesce(sum(streams), 0)::BIGINT AS streams,
        coalesce(sum(streams), 0) / nullif(max(week_streams), 0) AS share
    FROM totalled LEFT JOIN track_genres USING (track_id)
    GROUP BY ALL
)
SELECT w.*, p.share AS share_4w_ago
FROM weekly w LEFT JOIN weekly p ON p.genre = w.genre AND p.chart_date = w.chart_date - 28
