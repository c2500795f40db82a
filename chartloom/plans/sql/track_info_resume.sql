-- uses: track_versions
WITH wanted AS (
    SELECT split_part(uri, ':', -1) AS request_id, min(landed_at) AS landed_at
    FROM chart_rows
    GROUP BY ALL
)
SELECT
    request_id,
    CASE WHEN epoch(greatest(landed_at, received_at)) < epoch(DATE '2025-07-01') THEN 1 ELSE 2 END
        AS saved_in_run,
    seq, track_id, uri, duration_ms, explicit, isrc, album_type,
    release_date AS album_release_date, album_name
FROM wanted JOIN track_versions USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_in_run, seq DESC) = 1
