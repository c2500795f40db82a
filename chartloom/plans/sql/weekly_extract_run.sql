-- uses: downloaded_rows, track_ids, credits, last_feature_batches
WITH lines AS (
    SELECT
        d.*,
        split_part(uri, ':', -1) IN (SELECT request_id FROM track_versions) AS answered,
        (SELECT count(*) FROM last_feature_batches WHERE id = split_part(d.uri, ':', -1))
            AS records,
        (SELECT count(*) FROM credits c WHERE c.track_id = i.track_id) AS credited,
        NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = i.track_id) AS unfound
    FROM downloaded_rows d LEFT JOIN track_ids i USING (uri)
)
SELECT
    market, chart_date, source_file,
    count(*) AS chart_lines,
    count(DISTINCT uri) FILTER (answered) AS track_info_rows,
    sum(records)::BIGINT AS feature_rows,
    sum(credited + unfound::INT)::BIGINT AS artist_rows,
    count(*) FILTER (unfound) AS placeholder_rows
FROM lines
GROUP BY ALL
