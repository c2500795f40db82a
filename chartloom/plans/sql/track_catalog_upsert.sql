-- uses: track_versions
SELECT
    track_id, seq, track_name, duration_ms, popularity, explicit, isrc, album_id, release_date,
    coalesce(json_array_length(doc, '$.artists'), 0)::INT AS credit_count,
    count(*) OVER (PARTITION BY track_id) AS versions
FROM track_versions
QUALIFY is_current
