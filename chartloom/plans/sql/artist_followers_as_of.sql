-- uses: entries, credits, artist_versions
WITH leads AS (
    SELECT track_id, arg_min(artist_id, credit_pos) AS artist_id FROM credits GROUP BY ALL
), daily AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS known_on
    FROM artist_versions
    QUALIFY row_number() OVER (
        PARTITION BY artist_id, known_on ORDER BY received_at DESC, seq DESC
    ) = 1
)
SELECT
    market, chart_date, track_id, l.artist_id, a.received_at AS known_at, a.followers,
    a.popularity, b.followers AS followers_4w_ago
FROM entries
LEFT JOIN leads l USING (track_id)
ASOF LEFT JOIN daily a ON a.artist_id = l.artist_id AND a.known_on <= chart_date
ASOF LEFT JOIN daily b ON b.artist_id = l.artist_id AND b.known_on <= chart_date - 28
