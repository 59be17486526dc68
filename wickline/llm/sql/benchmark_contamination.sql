WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), patterns AS (
    SELECT id::VARCHAR AS item_id, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS first
          FROM split WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT id, width, unnest(firsts) AS first,
           unnest(list_transform(firsts, lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS firsts
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width
                FROM split WHERE NOT is_item))
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + width)) AS place
          FROM windows JOIN patterns USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
