-- uses: track_ids
SELECT *, count(*) OVER (PARTITION BY market, chart_date, track_id) AS copies
FROM chart_rows JOIN track_ids USING (uri)
WHERE track_id <> ''
QUALIFY row_number() OVER (PARTITION BY market, chart_date, track_id ORDER BY rank) = 1
