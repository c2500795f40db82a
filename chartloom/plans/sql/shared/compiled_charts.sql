WITH totals AS (
    SELECT
        market, played_on + ((11 - isodow(played_on)) % 7)::INT AS chart_date, track_id,
        sum(plays)::BIGINT AS streams
    FROM (SELECT DISTINCT * FROM play_reports)
    WHERE market IS NOT NULL AND played_on IS NOT NULL AND track_id IS NOT NULL
    GROUP BY ALL
    HAVING streams > 0
), ranked AS (
    SELECT *, (row_number() OVER by_streams)::INT AS rank
    FROM totals
    WINDOW by_streams AS (PARTITION BY market, chart_date ORDER BY streams DESC, track_id)
    QUALIFY rank <= 200
)
SELECT
    r.market, r.chart_date, r.track_id, r.rank, r.streams,
    min(r.rank) OVER so_far AS peak_rank,
    coalesce(p.rank, -1) AS previous_rank,
    (count(*) OVER so_far)::INT AS weeks_on_chart
FROM ranked r
LEFT JOIN ranked p
    ON p.market = r.market AND p.track_id = r.track_id AND p.chart_date = r.chart_date - 7
WINDOW so_far AS (PARTITION BY r.market, r.track_id ORDER BY r.chart_date)
