WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT
        doc_id,
        item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT
        doc_id,
        item,
        width,
        unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS gram
    FROM split, widths
    WHERE doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT found.doc_id, sought.item, unnest(range(found.place, found.place + found.width)) AS word
    FROM windows AS found JOIN windows AS sought USING (gram)
    WHERE found.doc_id IS NOT NULL AND sought.doc_id IS NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, len(words)
