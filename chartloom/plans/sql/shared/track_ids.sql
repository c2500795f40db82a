-- uses: file_lines
WITH uris AS (
    SELECT uri, regexp_replace(uri, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM (SELECT uri FROM chart_rows UNION SELECT uri FROM file_lines)
    WHERE uri IS NOT NULL
)
SELECT
    uri,
    CASE
        WHEN bare LIKE 'music:track:%' THEN 'uri'
        WHEN contains(bare, 'open.music.example/track/') THEN 'link'
        ELSE 'other'
    END AS form,
    CASE form
        WHEN 'uri' THEN split_part(bare, ':', -1)
        WHEN 'link' THEN regexp_extract(bare, '(?s).*/track/([^?/]*)', 1)
        ELSE bare
    END AS track_id
FROM uris
