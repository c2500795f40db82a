-- uses: downloaded_rows
SELECT DISTINCT *, 'archive' AS origin
FROM chart_rows ANTI JOIN downloaded_rows USING (market, chart_date)
UNION ALL
SELECT *, 'file' FROM downloaded_rows
