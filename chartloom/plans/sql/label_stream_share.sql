-- uses: entries
WITH labels AS (
    SELECT
        market, chart_date, coalesce(lower(trim(source, ' ')), '') AS label,
        count(*) AS tracks, min(rank) AS best_rank, coalesce(sum(streams), 0)::BIGINT AS streams
    FROM entries
    GROUP BY ALL
), shares AS (
    SELECT *, streams / nullif(sum(streams) OVER (PARTITION BY market, chart_date), 0) AS share
    FROM labels
)
SELECT
    s.*, p.share AS previous_share,
    sum(s.share * s.share) OVER (PARTITION BY s.market, s.chart_date) AS concentration
FROM shares s
LEFT JOIN shares p ON p.market = s.market AND p.label = s.label AND p.chart_date = s.chart_date - 7
