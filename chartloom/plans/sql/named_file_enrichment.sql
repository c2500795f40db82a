-- uses: file_lines, track_ids, credits, artists, last_feature_batches
WITH answers AS (
    SELECT request_id, arg_max(track_id, seq) AS info_track_id FROM track_versions GROUP BY ALL
), records AS (
    SELECT
        id AS request_id,
        count(*) AS feature_rows,
        flatten(list([
            name FOR name IN json_keys(element)
            IF json_type(element -> name) <> 'NULL' AND name NOT IN (
                'id', 'source', 'danceability', 'energy', 'valence', 'acousticness', 'tempo', 'loudness'
            )
        ])) AS extras
    FROM last_feature_batches
    GROUP BY id
), credited AS (
    SELECT track_id, count(artist_id) AS artist_rows, count(a.seq) AS artists_found
    FROM tracks LEFT JOIN credits USING (track_id) LEFT JOIN artists a USING (artist_id)
    GROUP BY ALL
)
SELECT
    file_id, line_no, rank,
    coalesce(nullif(date_text, ''), '2026-01-12') AS fetched_at,
    info_track_id,
    coalesce(feature_rows, 0) AS feature_rows,
    coalesce(artist_rows, 1) AS artist_rows,
    coalesce(artists_found, 0) AS artists_found,
    coalesce(array_to_string(list_sort(list_distinct(extras)), ','), '') AS extra_features
FROM (SELECT *, split_part(uri, ':', -1) AS request_id FROM file_lines)
LEFT JOIN answers USING (request_id)
LEFT JOIN records USING (request_id)
LEFT JOIN track_ids USING (uri)
LEFT JOIN credited USING (track_id)
WHERE good AND source_file LIKE '%.csv'
