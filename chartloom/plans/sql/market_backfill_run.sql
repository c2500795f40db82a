-- uses: requested_weeks, current_lines, downloaded_rows
WITH weeks AS (
    SELECT market, chart_date, archived, count(*) AS runs FROM requested_weeks GROUP BY ALL
), on_hand AS (
    SELECT DISTINCT market, chart_date, true AS archived, NULL::BIGINT AS file_id, rank, streams
    FROM chart_rows
    UNION ALL
    SELECT market, chart_date, false, file_id, rank, streams
    FROM downloaded_rows
    JOIN (SELECT DISTINCT market, chart_date, file_id FROM current_lines) USING (market, chart_date)
)
SELECT
    market, chart_date, runs,
    CASE WHEN archived THEN 'kept' WHEN file_id IS NULL THEN 'fetch' ELSE 'loaded' END AS outcome,
    file_id,
    count(rank) AS stored_rows,
    coalesce(sum(streams), 0)::BIGINT AS streams
FROM weeks LEFT JOIN on_hand USING (market, chart_date, archived)
GROUP BY ALL
