-- uses: entries, calendar
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY chart_date) AS chart_no FROM calendar
), islands AS (
    SELECT
        *,
        chart_no - row_number() OVER (PARTITION BY market, track_id ORDER BY chart_date) AS missed
    FROM entries JOIN numbered USING (market, chart_date)
)
SELECT
    market, track_id,
    (row_number() OVER (PARTITION BY market, track_id ORDER BY missed))::INT AS run_no,
    min(chart_date) AS start_date, max(chart_date) AS end_date, count(*) AS weeks,
    min(rank) AS best_rank, coalesce(sum(streams), 0)::BIGINT AS streams,
    max(chart_date) = (SELECT max(chart_date) FROM calendar c WHERE c.market = i.market) AS is_open
FROM islands i
GROUP BY market, track_id, missed
