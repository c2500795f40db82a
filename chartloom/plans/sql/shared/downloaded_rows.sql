-- uses: current_lines
SELECT
    market, chart_date, rank, uri, artist_names, track_name, source, peak_rank, previous_rank,
    weeks_on_chart, streams, source_file, modified_at AS landed_at
FROM current_lines
QUALIFY row_number() OVER (PARTITION BY market, chart_date, rank ORDER BY line_no) = 1
