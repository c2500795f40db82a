-- uses: page_visits
WITH counted AS (
    SELECT * FROM page_visits JOIN page_attempts USING (search_id, page_offset)
    WHERE tries = 4 AND attempt <= 4 AND seq <= coalesce(taken_seq, seq)
)
SELECT
    search_id, s.query_text, s.search_type, s.market,
    min(received_at) AS start_time,
    max(received_at) AS end_time,
    count(*) FILTER (good) AS batches,
    count(*) FILTER (status = 429) AS retries,
    coalesce(
        string_agg(page_no || ':HTTP ' || status, ';' ORDER BY page_no, seq)
            FILTER (status NOT IN (200, 401, 429)),
        ''
    ) AS errors,
    coalesce(sum(item_count) FILTER (good), 0)::BIGINT AS total_collected,
    coalesce(arg_max(total, page_no) FILTER (good), 0) AS total_available
FROM search_requests s LEFT JOIN counted USING (search_id)
GROUP BY ALL
