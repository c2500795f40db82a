-- uses: file_lines
WITH newest AS (
    SELECT file_id FROM file_names
    WHERE market IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market ORDER BY modified_at DESC, file_name DESC, file_id DESC
    ) = 1
)
SELECT
    market, line_no, file_id, source_file, date_text AS fetched_at, rank, uri, artist_names,
    track_name, source, peak_rank, previous_rank, weeks_on_chart, streams
FROM file_lines JOIN newest USING (file_id)
WHERE good
