-- uses: track_versions
WITH answers AS (
    SELECT * FROM track_versions QUALIFY seq = max(seq) OVER (PARTITION BY request_id)
)
SELECT DISTINCT
    market, chart_date, r.uri AS chart_uri, a.uri, track_id, duration_ms, explicit, isrc,
    album_type, release_date AS album_release_date, album_name, chart_date::VARCHAR AS fetched_at
FROM chart_rows r JOIN answers a ON request_id = split_part(r.uri, ':', -1)
