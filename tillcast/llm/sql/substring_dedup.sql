WITH places AS (
    SELECT doc_id, place, words[place] AS word,
           if(place + 49 <= len(words), array_to_string(words[place:place + 49], ' '), NULL) AS run
    FROM (
        SELECT *, unnest(generate_series(1, len(words))) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    )
), firsts AS (
    SELECT run, min(doc_id) AS first_id FROM places GROUP BY run
), judged AS (
    SELECT doc_id, place, word,
           bool_or(coalesce(first_id < doc_id, false))
               OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM places LEFT JOIN firsts USING (run)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
