WITH reports AS (
    SELECT DISTINCT
        *,
        played_on + ((11 - isodow(played_on)) % 7)::INT AS chart_date,
        make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM play_reports
    WHERE COLUMNS(['market', 'played_on', 'track_id', 'plays']) IS NOT NULL
)
SELECT
    market, chart_date, track_id, count(*) AS reports, sum(plays)::BIGINT AS plays,
    coalesce(sum(plays) FILTER (received_on >= chart_date + 2), 0)::BIGINT AS late_plays
FROM reports
GROUP BY ALL
