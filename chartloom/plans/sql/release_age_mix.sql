-- uses: entries, tracks
WITH releases AS (
    SELECT track_id, try_cast((release_date || '-01-01')[:10] AS DATE) AS released_on
    FROM tracks
    WHERE regexp_full_match(release_date, '\d{4}(-\d\d){0,2}') AND release_date NOT LIKE '0000%'
), bands AS (
    SELECT
        market, chart_date,
        CASE
            WHEN chart_date - released_on >= 365 THEN 'catalog'
            WHEN chart_date - released_on >= 28 THEN 'recent'
            WHEN chart_date >= released_on THEN 'new'
            WHEN chart_date < released_on THEN 'unreleased'
            ELSE 'unknown'
        END AS age_band,
        count(*) AS tracks, coalesce(sum(streams), 0)::BIGINT AS streams
    FROM entries LEFT JOIN releases USING (track_id)
    GROUP BY ALL
)
SELECT *, streams / nullif(sum(streams) OVER (PARTITION BY market, chart_date), 0) AS share
FROM bands
