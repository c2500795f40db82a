-- uses: lookups
WITH attempts AS (
    SELECT
        *,
        CASE WHEN id IS NOT NULL THEN 'answered' WHEN status = 404 THEN 'not_found' END AS ending,
        min(seq) FILTER (ending IS NOT NULL) OVER (PARTITION BY kind, request_id ORDER BY seq DESC)
            AS ended_by
    FROM lookups
), runs AS (
    SELECT
        kind, coalesce(any_value(ending), 'open') AS outcome, count(*) AS attempts,
        (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS wait_s
    FROM attempts
    GROUP BY kind, request_id, ended_by
)
SELECT
    kind, outcome, attempts, count(*) AS lookups, avg(wait_s) AS mean_wait_s,
    max(wait_s) AS max_wait_s
FROM runs
GROUP BY ALL
