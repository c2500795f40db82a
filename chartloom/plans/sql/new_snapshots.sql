-- uses: usable_lines
SELECT
    source_file, line_no, file_id, market, chart_date, rank, uri, artist_names, track_name,
    source, peak_rank, previous_rank, weeks_on_chart, streams
FROM usable_lines
WHERE source_file NOT IN (SELECT source_file FROM chart_rows)
QUALIFY rank() OVER (PARTITION BY source_file ORDER BY modified_at DESC, file_id DESC) = 1
