-- uses: entries
SELECT
    market, track_id, min(chart_date) AS first_date, max(chart_date) AS last_date,
    count(*) AS weeks, min(rank) AS best_rank, arg_max(rank, chart_date) AS latest_rank,
    coalesce(sum(streams), 0)::BIGINT AS total_streams
FROM entries
GROUP BY ALL
