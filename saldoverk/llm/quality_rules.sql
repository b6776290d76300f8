-- What `queries.quality_rules` returns, stated for DuckDB over a view named `documents` with distinct ids.
WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS gram
    FROM places
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
    )
    GROUP BY doc_id
),
stops AS (SELECT doc_id, count(*) AS n_stop_words FROM places WHERE word IN ($stop_words) GROUP BY doc_id),
judged AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS repeated,
           concat_ws(
               ',',
               if(n_words < 50, 'too_short', NULL),
               if(100 * repeated > 50 * n_words, 'repeated_phrases', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
               if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
               if(100 * coalesce(n_stop_words, 0) < 2 * n_words, 'few_stop_words', NULL),
               if(100 * n_dup_lines > 50 * len(lines), 'repeated_lines', NULL)
           ) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words,
       n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
