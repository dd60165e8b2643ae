WITH RECURSIVE crc_steps(entry, step, value) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT entry, step + 1, xor(value >> 1, (value & 1) * 3988292384) FROM crc_steps WHERE step < 8
),
crc_table AS (SELECT list(value ORDER BY entry) AS entries FROM crc_steps WHERE step = 8),
sized AS (
    SELECT
        doc_id,
        coalesce(strlen(text), 0) + 16 AS size,
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(coalesce(text, ''))), '..')] AS bytes
    FROM documents
),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT
    doc_id,
    size,
    xor(
        list_reduce([4294967295] || bytes, lambda crc, byte: xor(entries[(xor(crc, byte) & 255) + 1], crc >> 8)),
        4294967295
    ) AS text_crc32,
    'bytes' AS law,
    shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
    NULL::INTEGER AS grown_shard
FROM placed, crc_table
