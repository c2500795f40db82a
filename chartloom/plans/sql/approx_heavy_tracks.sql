SELECT
    played_on + ((11 - isodow(played_on)) % 7)::INT AS chart_date, track_id,
    (sum(sum(plays)) OVER (PARTITION BY chart_date))::BIGINT AS week_plays,
    sum(plays)::BIGINT AS approx_plays
FROM (SELECT DISTINCT * FROM play_reports)
WHERE plays > 0 AND played_on IS NOT NULL AND track_id IS NOT NULL
GROUP BY chart_date, track_id
QUALIFY approx_plays * 500 >= week_plays
