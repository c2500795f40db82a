-- uses: entries, calendar
SELECT
    e.market, e.chart_date, e.track_id, e.rank,
    min(e.rank) OVER so_far AS seen_peak,
    (count(*) OVER so_far)::INT AS seen_weeks,
    coalesce(p.rank, -1) AS seen_previous,
    coalesce(e.peak_rank > seen_peak, false) AS peak_conflict,
    coalesce(e.weeks_on_chart < seen_weeks, false) AS weeks_conflict,
    coalesce(c.market IS NOT NULL AND e.previous_rank <> seen_previous, false) AS previous_conflict
FROM entries e
LEFT JOIN entries p
    ON p.market = e.market AND p.track_id = e.track_id AND p.chart_date = e.chart_date - 7
LEFT JOIN calendar c ON c.market = e.market AND c.chart_date = e.chart_date - 7
WINDOW so_far AS (PARTITION BY e.market, e.track_id ORDER BY e.chart_date)
