-- uses: entries, features
WITH missing AS (
    SELECT
        track_id, min(rank) AS best,
        CASE WHEN best <= 10 THEN 'top10' WHEN best <= 50 THEN 'top50' ELSE 'rest' END AS band,
        row_number() OVER (PARTITION BY band ORDER BY best, track_id) - 1 AS n
    FROM entries ANTI JOIN features USING (track_id)
    GROUP BY track_id
)
SELECT
    band, n // 5 AS batch_no, string_agg(track_id, ',' ORDER BY n) AS ids,
    count(*)::INT AS id_count, min(best) AS best_rank
FROM missing
GROUP BY ALL
