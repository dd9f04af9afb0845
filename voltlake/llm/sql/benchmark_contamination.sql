WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
        AS both_tables(is_item, id, text)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT is_item, id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM places, (SELECT DISTINCT least(n_words, 10) AS size FROM places WHERE is_item)
    WHERE NOT is_item OR size = least(n_words, 10)
    QUALIFY place + size <= n_words
), occurrences AS (
    SELECT seen.id, item.id AS item_id, unnest(range(seen.place, seen.place + seen.size)) AS hit
    FROM windows AS seen JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT seen.is_item
), found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM occurrences GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
