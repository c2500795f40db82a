-- uses: entries
SELECT
    e.market, e.chart_date, e.track_id, e.rank, e.streams,
    CASE
        WHEN e.previous_rank = -1 THEN if(e.weeks_on_chart = 1, 'new', 're-entry')
        WHEN e.previous_rank > 0 THEN ['down', 'same', 'up'][sign(e.previous_rank - e.rank) + 2]
    END AS movement,
    CASE WHEN e.previous_rank > 0 THEN e.previous_rank - e.rank END AS rank_change,
    e.streams / max(p.streams) FILTER (p.chart_date = e.chart_date - 7 AND p.streams > 0) - 1
        AS stream_growth,
    avg(p.streams) AS mean_streams_4w
FROM entries e JOIN entries p USING (market, track_id)
WHERE p.chart_date BETWEEN e.chart_date - 21 AND e.chart_date
GROUP BY 1, 2, 3, 4, 5, 6, 7
