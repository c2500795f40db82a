-- uses: entries, compiled_charts
WITH ranks AS (
    SELECT
        market, chart_date, e.rank AS published, c.rank AS compiled,
        e.rank IS NOT NULL AND c.rank IS NOT NULL AS in_both,
        rank() OVER (PARTITION BY market, chart_date, in_both ORDER BY e.rank) AS x,
        rank() OVER (PARTITION BY market, chart_date, in_both ORDER BY c.rank) AS y
    FROM entries e FULL JOIN compiled_charts c USING (market, chart_date, track_id)
)
SELECT
    market, chart_date,
    count(published) AS published_tracks,
    count(compiled) AS compiled_tracks,
    count(*) FILTER (in_both) AS shared,
    count(*) FILTER (published <= 10 AND compiled <= 10) AS shared_top10,
    CASE WHEN shared >= 3 THEN corr(x, y) FILTER (in_both) END AS rank_correlation
FROM ranks
GROUP BY market, chart_date
HAVING published_tracks > 0 AND compiled_tracks > 0
