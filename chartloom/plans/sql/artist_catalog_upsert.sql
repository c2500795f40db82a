-- uses: artists
WITH first_load AS (
    SELECT * FROM artist_versions
    WHERE epoch(received_at) < epoch(DATE '2025-07-01')
    QUALIFY seq = max(seq) OVER (PARTITION BY artist_id)
)
SELECT
    artist_id, a.seq, a.artist_name, a.followers, a.popularity, a.genres,
    CASE
        WHEN f.seq IS NULL THEN 'inserted'
        WHEN (a.artist_name, a.followers, a.popularity, a.genres)
            IS DISTINCT FROM (f.artist_name, f.followers, f.popularity, f.genres) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM artists a LEFT JOIN first_load f USING (artist_id)
