WITH texts AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT
        id::VARCHAR AS item_id,
        least(len(words), 13) AS size,
        unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)])
            AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT
        id AS doc_id, size,
        unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)])
            AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT
    doc_id, n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
