WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, place - 1 AS start,
        CASE
            WHEN [word, lead(word) OVER onward] = ['cc', 'by'] THEN 'cc-by'
            WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
