-- uses: entries, features
WITH weighted AS (
    SELECT *, CASE WHEN streams > 0 THEN streams END AS weight
    FROM entries LEFT JOIN features USING (track_id)
)
SELECT
    market, chart_date, if(rank <= 10, 'top10', 'rest') AS band,
    count(*) AS entries, count(seq) AS with_features,
    sum(weight * danceability) / sum(weight) FILTER (danceability IS NOT NULL) AS danceability,
    sum(weight * energy) / sum(weight) FILTER (energy IS NOT NULL) AS energy,
    sum(weight * valence) / sum(weight) FILTER (valence IS NOT NULL) AS valence,
    sum(weight * acousticness) / sum(weight) FILTER (acousticness IS NOT NULL) AS acousticness,
    sum(weight * tempo) / sum(weight) FILTER (tempo IS NOT NULL) AS tempo
FROM weighted
GROUP BY ALL
