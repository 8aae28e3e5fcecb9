WITH split_texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM main.documents
        UNION ALL SELECT true, item_id, text FROM main.benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split_texts WHERE is_item AND len(words) > 0),
placed AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split_texts),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
stretches AS (
    SELECT is_item, id, n, place, width, array_to_string(ahead[:width], ' ') AS stretch
    FROM onward, widths WHERE len(ahead) >= width
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM stretches doc JOIN stretches item USING (stretch)
    WHERE NOT doc.is_item AND item.is_item AND item.width = least(item.n, 10)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split_texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
