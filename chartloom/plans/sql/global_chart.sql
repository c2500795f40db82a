-- uses: entries
WITH ranked AS (
    SELECT
        chart_date, track_id,
        (row_number() OVER (
            PARTITION BY chart_date ORDER BY coalesce(sum(e.streams), 0) DESC, track_id
        ))::INT AS global_rank,
        coalesce(sum(e.streams), 0)::BIGINT AS streams,
        count(*) AS markets,
        count(*) FILTER (rank = 1) AS number_ones,
        first(market ORDER BY e.streams DESC NULLS LAST, market) AS top_market
    FROM entries e
    GROUP BY chart_date, track_id
    QUALIFY global_rank <= 200
)
SELECT r.*, coalesce(p.global_rank, -1) AS previous_global_rank
FROM ranked r LEFT JOIN ranked p ON p.track_id = r.track_id AND p.chart_date = r.chart_date - 7
