-- uses: calendar
WITH weeks AS (
    SELECT
        run_id, market,
        as_of - ((isodow(as_of) + 3) % 7)::INT AS latest_week,
        unnest(range(weeks))::INT AS week_index
    FROM chart_requests
)
SELECT w.*, latest_week - 7 * week_index AS chart_date, c.market IS NOT NULL AS archived
FROM weeks w
LEFT JOIN calendar c ON c.market = w.market AND c.chart_date = latest_week - 7 * week_index
