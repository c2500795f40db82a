-- uses: entries, track_artists
WITH totalled AS (
    SELECT *, sum(streams) OVER (PARTITION BY market, chart_date) AS chart_streams FROM entries
), artists AS (
    SELECT
        market, chart_date, artist_id, count(*) AS tracks, min(rank) AS best_rank,
        coalesce(sum(streams), 0)::BIGINT AS streams,
        coalesce(sum(streams), 0) / nullif(max(chart_streams), 0) AS share
    FROM totalled JOIN track_artists USING (track_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY market, chart_date ORDER BY streams DESC))::INT AS artist_rank
FROM artists
