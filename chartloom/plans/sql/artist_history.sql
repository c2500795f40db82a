-- uses: artist_versions
WITH states AS (
    SELECT *, json_array(artist_name, followers, popularity, genres)::VARCHAR AS state
    FROM artist_versions
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY artist_id ORDER BY seq) AS starts
    FROM states
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY artist_id ORDER BY seq))::INT AS version
    FROM changes
)
SELECT
    artist_id, version, artist_name, followers, popularity, genres,
    arg_min(received_at, seq) AS valid_from,
    lead(valid_from) OVER (PARTITION BY artist_id ORDER BY version) AS valid_to,
    count(*) AS lookups
FROM numbered
GROUP BY artist_id, version, artist_name, followers, popularity, genres
