-- All columns of quality_verdicts but the verdict of the line rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
