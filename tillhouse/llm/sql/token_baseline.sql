-- All columns of document_likelihoods but the subword model's score.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '') AS tokens,
    -- CRC-32 of the id, one bit at a time.
    coalesce(xor(list_reduce(
        flatten([[(ascii(digit)::BIGINT >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
        4294967295
    ), 4294967295) % 7 = 2, false) AS held_out
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS MATERIALIZED (
    SELECT token, count(*) AS c FROM occurrences WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    fsum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM occurrences LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
