SELECT DISTINCT
    market, chart_date, week_index::INT AS week_index, rank, uri, artist_names, track_name, source,
    peak_rank, previous_rank, weeks_on_chart, streams
FROM chart_rows
JOIN range(10) AS wanted(week_index) ON chart_date = DATE '2025-12-25' - 7 * week_index::INT
