-- uses: entries
WITH stays AS (
    SELECT
        market, track_id,
        min(chart_date) AS first_date, max(chart_date) AS last_date,
        count(*) AS weeks, min(rank) AS best_rank,
        (first(chart_date ORDER BY rank, chart_date) - min(chart_date))::INT AS days_to_best,
        max(streams) FILTER (streams > 0) AS top_streams,
        first(chart_date ORDER BY streams DESC, chart_date) FILTER (streams > 0) AS top_date
    FROM entries
    GROUP BY ALL
), declines AS (
    SELECT
        market, track_id,
        (min(chart_date - top_date) FILTER (streams <= top_streams / 2))::INT AS half_life_days,
        CASE WHEN count(*) >= 3 THEN regr_slope(ln(streams), (chart_date - top_date) / 7) END
            AS weekly_decay
    FROM entries JOIN stays USING (market, track_id)
    WHERE streams > 0 AND chart_date >= top_date
    GROUP BY ALL
)
SELECT * FROM stays LEFT JOIN declines USING (market, track_id)
