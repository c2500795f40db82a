-- uses: entries
SELECT
    market, e.chart_date, track_id, e.rank, e.streams,
    avg(p.streams) AS baseline,
    e.streams / baseline AS ratio,
    count(*) OVER (PARTITION BY e.chart_date, track_id) AS spiking_markets
FROM entries e JOIN entries p USING (market, track_id)
WHERE e.chart_date - p.chart_date BETWEEN 1 AND 28 AND p.streams > 0
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 3 AND e.streams * count(*) >= 2 * sum(p.streams)
