-- uses: entries, lookups, feature_elements
WITH records AS (
    SELECT 'chart' AS target, market || '/' || chart_date || '/' || nullif(track_id, '') AS id
    FROM chart_rows LEFT JOIN track_ids USING (uri)
    UNION ALL
    SELECT kind, id FROM lookups
    UNION ALL
    SELECT 'feature', id FROM feature_elements
    UNION ALL
    SELECT 'feature', NULL FROM feature_responses
    WHERE (status = 200 AND json_type(try_cast(body AS JSON), '$.audio_features') = 'ARRAY')
        IS NOT TRUE
)
SELECT
    t.target,
    count(r.target) AS raw_rows,
    count(r.target) - count(id) AS rejected_rows,
    count(id) - count(DISTINCT id) AS superseded_rows,
    count(DISTINCT id) AS loaded_rows
FROM (VALUES ('chart'), ('track'), ('artist'), ('feature')) AS t(target)
LEFT JOIN records r ON r.target = t.target
GROUP BY ALL
