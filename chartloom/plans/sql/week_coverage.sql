-- uses: requested_weeks
SELECT
    run_id, r.market,
    as_of - ((isodow(as_of) + 3) % 7)::INT AS latest_week,
    count(chart_date)::INT AS requested,
    (count(*) FILTER (archived))::INT AS obtained,
    coalesce(string_agg(chart_date, ',' ORDER BY chart_date DESC) FILTER (NOT archived), '')
        AS missing_dates,
    obtained / nullif(requested, 0) AS coverage
FROM chart_requests r LEFT JOIN requested_weeks USING (run_id)
GROUP BY run_id, r.market, as_of
