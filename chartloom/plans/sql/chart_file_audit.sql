-- uses: current_lines
WITH counts AS (
    SELECT file_id, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines
    FROM chart_files LEFT JOIN file_lines USING (file_id)
    GROUP BY ALL
)
SELECT
    file_id, file_name, market, date_text, chart_date,
    CASE
        WHEN market IS NULL THEN 'not_chart'
        WHEN chart_date IS NULL THEN 'undated'
        WHEN NOT has_header THEN 'bad_header'
        WHEN good_lines = 0 THEN 'no_rows'
        WHEN file_id IN (SELECT file_id FROM current_lines) THEN 'current'
        ELSE 'superseded'
    END AS status,
    good_lines, bad_lines
FROM file_names JOIN counts USING (file_id)
