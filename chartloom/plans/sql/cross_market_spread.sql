-- uses: entries
WITH arrivals AS (
    SELECT * FROM entries QUALIFY chart_date = min(chart_date) OVER (PARTITION BY market, track_id)
), origins AS (
    SELECT
        track_id, min(chart_date) AS first_date,
        first(market ORDER BY chart_date, rank, market) AS origin_market
    FROM arrivals
    GROUP BY ALL
), widest AS (
    SELECT track_id, count(*) AS widest_reach, chart_date AS widest_date
    FROM entries
    GROUP BY track_id, chart_date
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, chart_date) = 1
)
SELECT
    track_id, first_date, origin_market,
    count(*) AS markets,
    count(*) FILTER (chart_date <= first_date + 28) AS markets_in_28_days,
    (median(chart_date - first_date) FILTER (market <> origin_market))::DOUBLE AS median_lag_days,
    widest_reach, widest_date
FROM arrivals JOIN origins USING (track_id) JOIN widest USING (track_id)
GROUP BY ALL
