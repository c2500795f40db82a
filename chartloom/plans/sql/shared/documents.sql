-- uses: lookups
SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY seq DESC) = 1 AS is_current
FROM lookups
WHERE id IS NOT NULL
