-- uses: track_ids
SELECT
    uri, split_part(uri, ':', -1) AS uri_tail, track_id, form,
    split_part(uri, ':', -1) = track_id AS rules_agree,
    count(*) AS row_count
FROM (SELECT DISTINCT * FROM chart_rows) JOIN track_ids USING (uri)
GROUP BY ALL
