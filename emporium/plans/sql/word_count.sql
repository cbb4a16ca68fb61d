WITH w AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS docs FROM w GROUP BY word
