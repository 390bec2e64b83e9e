WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), places AS (
    SELECT doc_id, start, word,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start
                                       ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM places
          JOIN windows ON word = split_part(phrase, ' ', 1) AND starts_with(onward || ' ', phrase || ' '))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
