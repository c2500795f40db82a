WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market, chart_date ORDER BY rank) - 1 AS n
    FROM (SELECT DISTINCT * FROM chart_rows WHERE uri IS NOT NULL)
)
SELECT
    market, chart_date, (n // 5)::INT AS batch_no,
    string_agg(split_part(uri, ':', -1), ',' ORDER BY rank) AS ids,
    count(*)::INT AS id_count,
    min(rank) AS first_rank
FROM numbered
GROUP BY ALL
