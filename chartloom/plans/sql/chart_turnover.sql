-- uses: entries
WITH earlier AS (
    SELECT market, chart_date + 7 AS chart_date, track_id, rank FROM entries
)
SELECT
    market, chart_date,
    count(e.rank + p.rank) AS stayed,
    count(e.rank) - stayed AS entered,
    count(p.rank) - stayed AS exited,
    entered / count(e.rank) AS turnover,
    avg(abs(e.rank - p.rank)) AS mean_rank_move,
    min(p.rank) FILTER (e.rank IS NULL) AS best_exit_rank
FROM entries e FULL JOIN earlier p USING (market, chart_date, track_id)
GROUP BY market, chart_date
HAVING count(e.rank) > 0 AND count(p.rank) > 0
