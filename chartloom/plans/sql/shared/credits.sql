-- uses: tracks
SELECT
    track_id,
    (n - 1)::INT AS credit_pos,
    credit ->> '$.id' AS artist_id,
    credit ->> '$.name' AS credit_name
FROM tracks, unnest(doc -> '$.artists[*]') WITH ORDINALITY AS listed(credit, n)
WHERE (credit ->> '$.id') <> ''
