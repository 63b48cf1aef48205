-- Places of three phrases in the words of each document.
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), places AS (
    SELECT doc_id, w, list_filter(range(len(w)), lambda i:
        (w[i + 1] = 'cc' AND w[i + 2] = 'by')
        OR (w[i + 1] = 'general' AND w[i + 2] = 'public' AND w[i + 3] = 'license')
        OR (w[i + 1] = 'all' AND w[i + 2] = 'rights' AND w[i + 3] = 'reserved')) AS p
    FROM words
)
SELECT doc_id, len(w) AS n_words, len(p) AS n_base, list_min(p) AS first_word, list_max(p) AS last_word,
    array_to_string(list_sort(list_distinct(list_transform(p, lambda i:
        CASE w[i + 1] WHEN 'cc' THEN 'cc-by' WHEN 'general' THEN 'gpl' ELSE 'reserved' END))), ',') AS base_labels
FROM places
