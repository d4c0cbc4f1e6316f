-- DuckDB. The part of `likelihood_scores` that follows from counts alone. The empty string is the end mark.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS word
    FROM (
        -- CRC-32 of the id's digits, bit by bit: each byte is mixed in before the first of its eight shifts.
        SELECT *, xor(list_reduce(
            list_prepend(4294967295, flatten([[ascii(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::VARCHAR, '')])),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)), 4294967295) % 7 = 2 AS held_out
        FROM documents)
), counts AS (
    SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out
