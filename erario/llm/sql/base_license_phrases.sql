-- Per document, its words and the places at which one of the three base phrases stands.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT row, place, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS three,
           lead(word, 3) OVER onward AS fourth
    FROM words
    WINDOW onward AS (PARTITION BY row ORDER BY place)
), places AS (
    SELECT row, place, CASE
        WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
        WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
        WHEN three = 'cc by nc' THEN 'cc-by-nc'
    END AS label
    FROM runs
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row)
GROUP BY row, doc_id, n_words
