-- uses: requested_weeks
WITH named AS (
    SELECT *, 'regional-' || market || '-weekly-' || chart_date || '.csv' AS file_name
    FROM requested_weeks
)
SELECT
    run_id, market, chart_date, week_index,
    'https://charts.music.example/view/regional-' || market || '-weekly/' || chart_date AS url,
    file_name,
    CASE
        WHEN archived THEN 'archived'
        WHEN file_name IN (SELECT file_name FROM chart_files) THEN 'downloaded'
        ELSE 'missing'
    END AS state
FROM named
