-- uses: file_names
WITH split AS (
    SELECT
        file_id, file_name AS source_file, modified_at, market, date_text, chart_date,
        generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM file_names
    WHERE has_header
), unquoted AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        ) AS f
    FROM split
    WHERE line_no > 1 AND line <> ''
)
SELECT
    * EXCLUDE (line, f),
    try_cast(f[1] AS INT) AS rank,
    f[2] AS uri, f[3] AS artist_names, f[4] AS track_name, f[5] AS source,
    try_cast(f[6] AS INT) AS peak_rank,
    try_cast(f[7] AS INT) AS previous_rank,
    try_cast(f[8] AS INT) AS weeks_on_chart,
    try_cast(f[9] AS BIGINT) AS streams,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}')
        AND rank IS NOT NULL
        AND regexp_full_match(concat_ws(',', f[1], f[6], f[7], f[8], f[9]), '-?\d+(,-?\d+)*')
        AND list_count(f[6:9]) = list_count([peak_rank, previous_rank, weeks_on_chart, streams])
        AS good
FROM unquoted
