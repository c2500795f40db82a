-- uses: entries, current_lines
WITH archived AS (
    SELECT * FROM entries SEMI JOIN current_lines USING (market, chart_date)
), revised AS (
    SELECT *
    FROM current_lines JOIN track_ids USING (uri) SEMI JOIN chart_rows USING (market, chart_date)
    WHERE track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY market, chart_date, track_id ORDER BY rank, line_no) = 1
)
SELECT
    market, chart_date, track_id,
    CASE WHEN a.rank IS NULL THEN 'added' WHEN r.rank IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.rank AS old_rank, r.rank AS new_rank, a.streams AS old_streams, r.streams AS new_streams
FROM archived a FULL JOIN revised r USING (market, chart_date, track_id)
WHERE a.rank IS DISTINCT FROM r.rank OR a.streams IS DISTINCT FROM r.streams
