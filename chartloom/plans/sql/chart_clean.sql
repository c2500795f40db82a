-- uses: entries
SELECT
    market, chart_date, track_id, rank, artist_names, track_name, source, peak_rank,
    nullif(previous_rank, -1) AS previous_rank, weeks_on_chart, streams, copies,
    peak_rank IS NULL OR peak_rank < 1 OR peak_rank > rank AS bad_peak,
    weeks_on_chart IS NULL OR weeks_on_chart < 1 AS bad_weeks,
    streams IS NULL OR streams < 1 AS bad_streams,
    coalesce(streams >= lag(streams) OVER (PARTITION BY market, chart_date ORDER BY rank), false)
        AS out_of_order
FROM entries
