-- uses: usable_lines, track_ids, credits, artists
SELECT
    file_id, line_no, coalesce(credit_pos, -1) AS credit_pos, market, chart_date, source_file,
    rank, track_id, l.track_name, streams,
    coalesce(c.artist_id, '') AS artist_id,
    CASE WHEN t.seq IS NULL THEN '' ELSE credit_name END AS artist_name_from_track,
    t.seq IS NOT NULL AS track_found,
    a.seq IS NOT NULL AS artist_found,
    followers AS artist_followers
FROM usable_lines l
LEFT JOIN track_ids USING (uri)
LEFT JOIN tracks t USING (track_id)
LEFT JOIN credits c USING (track_id)
LEFT JOIN artists a USING (artist_id)
WHERE t.seq IS NULL OR credit_pos IS NOT NULL
