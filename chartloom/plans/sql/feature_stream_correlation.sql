-- uses: entries, features
WITH totals AS (
    SELECT market, track_id, sum(streams) AS total FROM entries GROUP BY ALL HAVING total > 0
), feature_values AS (
    UNPIVOT features ON danceability, energy, valence, acousticness, tempo, loudness
    INTO NAME feature VALUE amount
)
SELECT
    market, feature, count(*) AS tracks, avg(amount) AS mean_value,
    CASE WHEN count(*) >= 3 AND count(DISTINCT amount) > 1 AND count(DISTINCT total) > 1
        THEN corr(amount, ln(total))
    END AS correlation
FROM totals JOIN feature_values USING (track_id)
GROUP BY ALL
