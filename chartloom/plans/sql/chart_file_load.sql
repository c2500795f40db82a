-- uses: current_lines
SELECT
    market, chart_date, line_no, rank, uri, artist_names, track_name, source, peak_rank,
    previous_rank, weeks_on_chart, streams, source_file
FROM current_lines
