-- uses: track_ids
WITH charts AS (
    SELECT
        market, chart_date,
        count(*) AS row_count,
        count(*) - count(DISTINCT rank) AS repeated_rows,
        greatest(max(rank), 0) - count(DISTINCT rank) FILTER (rank > 0) AS missing_ranks,
        count(DISTINCT rank) FILTER (coalesce(track_id, '') = '') AS rows_without_id,
        count(DISTINCT rank) FILTER (track_id <> '') - count(DISTINCT nullif(track_id, ''))
            AS repeated_tracks,
        count(DISTINCT rank) FILTER (streams IS NULL) AS null_streams,
        (make_timestamp(epoch_us(max(landed_at)))::DATE - chart_date)::INT AS days_to_land
    FROM chart_rows LEFT JOIN track_ids USING (uri)
    GROUP BY market, chart_date
)
SELECT
    *,
    (chart_date - lag(chart_date) OVER (PARTITION BY market ORDER BY chart_date))::INT
        AS days_since_previous,
    repeated_rows + missing_ranks + rows_without_id + repeated_tracks + null_streams = 0 AS passed
FROM charts
