"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM (
        SELECT doc_id, coalesce(text, '') AS body, source, count(*) AS n FROM documents GROUP BY ALL
    )
), windows AS (
    SELECT doc, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM docs
), repeats AS (
    SELECT doc, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc, unnest(range(place, place + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, run) > 1)
    )
    GROUP BY doc
), lines AS (
    SELECT *,
        regexp_replace(lower(line), '[^\pL0-9]+', '', 'g').regexp_replace('\d+', '0', 'g') AS bare
    FROM (SELECT doc, source, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged AS (
    SELECT doc, length(line) AS chars, count(DISTINCT doc) OVER (PARTITION BY source, bare)
        > greatest(3, least(300, 0.001 * count(DISTINCT doc) OVER (PARTITION BY source))) AS goes
    FROM lines WHERE bare <> ''
), removals AS (
    SELECT doc, count(*) FILTER (goes) AS n_lines, sum(chars) FILTER (goes) AS gone,
        sum(chars) AS had
    FROM judged GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines WHERE doc = docs.doc) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines, 0) AS removed_lines, coalesce(gone, 0)::BIGINT AS removed_chars,
        coalesce(had - gone < greatest(40, 0.2 * had), false) AS depleted, unnest(range(n))
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN removals USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND NOT depleted AS kept, removed_lines, removed_chars, depleted
FROM measured
"""
