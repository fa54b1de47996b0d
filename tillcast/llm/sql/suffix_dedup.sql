WITH places AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte,
           if(place + 49 <= octet_length(bytes), bytes[place:place + 49], NULL) AS run
    FROM (
        SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place
        FROM documents
    )
), firsts AS (
    SELECT run, min(doc_id) AS first_id FROM places GROUP BY run
), judged AS (
    SELECT doc_id, place, byte,
           bool_or(coalesce(first_id < doc_id, false))
               OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM places LEFT JOIN firsts USING (run)
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
        AS starts_span
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (starts_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
