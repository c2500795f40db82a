-- uses: entries
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY market) AS size
    FROM (SELECT DISTINCT market, track_id FROM entries)
)
SELECT
    a.market AS market_a, b.market AS market_b, a.size AS tracks_a, b.size AS tracks_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.track_id = b.track_id AND a.market < b.market
GROUP BY 1, 2, 3, 4
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
