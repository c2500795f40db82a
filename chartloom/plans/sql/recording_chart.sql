-- uses: entries, recordings
WITH grouped AS (
    SELECT
        market, chart_date, coalesce(group_id, track_id) AS group_id,
        count(*) AS tracks, min(rank) AS best_rank, coalesce(sum(streams), 0)::BIGINT AS streams
    FROM entries LEFT JOIN recordings USING (track_id)
    GROUP BY ALL
)
SELECT *, (row_number() OVER by_streams)::INT AS recording_rank
FROM grouped
WINDOW by_streams AS (PARTITION BY market, chart_date ORDER BY streams DESC, best_rank)
