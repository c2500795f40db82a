-- uses: entries, calendar
WITH debuts AS (
    SELECT * FROM entries
    QUALIFY chart_date = min(chart_date) OVER (PARTITION BY market, track_id)
        AND previous_rank = -1 AND weeks_on_chart = 1
)
SELECT
    strftime(d.chart_date, '%Y-%m') AS cohort,
    ((c.chart_date - d.chart_date) // 7)::INT AS weeks_after,
    count(*) AS observed, count(e.rank) AS retained, count(e.rank) / count(*) AS retention
FROM debuts d
JOIN calendar c
    ON c.market = d.market AND list_contains(range(7, 85, 7), c.chart_date - d.chart_date)
LEFT JOIN entries e
    ON e.market = d.market AND e.track_id = d.track_id AND e.chart_date = c.chart_date
GROUP BY ALL
