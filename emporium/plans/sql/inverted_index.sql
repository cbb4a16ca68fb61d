WITH w AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM documents WHERE text IS NOT NULL
),
f AS (SELECT word, doc_id, count(*) AS occurrences FROM w GROUP BY word, doc_id),
d AS (SELECT word, count(*) AS docs FROM f GROUP BY word)
SELECT word, doc_id, occurrences, docs, occurrences * ln((SELECT count(DISTINCT doc_id) FROM f) / docs) AS weight
FROM f JOIN d USING (word)
