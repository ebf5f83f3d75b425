WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda n: words[n:n + 2])) AS triple
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS words_in_repeats
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words_in_repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
