-- uses: credits
SELECT track_id, artist_id, min(credit_pos) AS credit_pos FROM credits GROUP BY ALL
