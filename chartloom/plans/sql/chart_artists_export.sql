-- uses: track_ids, credits, artists
SELECT
    r.* EXCLUDE (source_file, landed_at),
    track_id,
    coalesce(credit_pos, -1) AS credit_pos,
    coalesce(c.artist_id, '') AS artist_id,
    CASE WHEN t.seq IS NULL THEN '' ELSE credit_name END AS artist_name_from_track,
    t.seq IS NOT NULL AS track_found,
    source_file,
    chart_date::VARCHAR AS fetched_at,
    a.seq IS NOT NULL AS artist_found,
    artist_name,
    followers AS artist_followers,
    a.popularity AS artist_popularity,
    array_to_string(list_sort(list_filter(json_keys(a.doc), lambda k: k <> 'images')), ',')
        AS artist_fields
FROM (SELECT DISTINCT * FROM chart_rows) r
LEFT JOIN track_ids USING (uri)
LEFT JOIN tracks t USING (track_id)
LEFT JOIN credits c USING (track_id)
LEFT JOIN artists a USING (artist_id)
WHERE t.seq IS NULL OR credit_pos IS NOT NULL
