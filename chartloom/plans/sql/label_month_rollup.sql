-- uses: entries
SELECT
    level::INT AS level,
    if(level >= 1, strftime(chart_date, '%Y-%m'), '*') AS month,
    if(level >= 2, coalesce(lower(trim(source, ' ')), ''), '*') AS label,
    if(level >= 3, market, '*') AS market,
    count(*) AS entries, count(*) FILTER (rank <= 10) AS top10_entries,
    count(DISTINCT track_id) AS tracks, coalesce(sum(streams), 0)::BIGINT AS streams
FROM (SELECT *, unnest(range(4)) AS level FROM entries)
GROUP BY ALL
