-- uses: entries
WITH moves AS (
    SELECT
        *,
        CASE WHEN previous_rank > 0 THEN previous_rank - rank END AS rank_change,
        CASE
            WHEN rank_change > 0 THEN 'climber'
            WHEN rank_change < 0 THEN 'faller'
            WHEN previous_rank = -1 AND weeks_on_chart = 1 THEN 'debut'
        END AS category
    FROM entries
)
SELECT
    market, chart_date, category, (row_number() OVER by_move)::INT AS place,
    track_id, track_name, rank, rank_change, streams
FROM moves
WHERE category IS NOT NULL
WINDOW by_move AS (PARTITION BY market, chart_date, category ORDER BY abs(rank_change) DESC, rank)
QUALIFY place <= 5
