WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), wanted AS (
    SELECT id AS item_id, unnest([words[n : n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM split WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT id, generate_subscripts(words, 1) AS number, unnest(words) AS word
    FROM split WHERE NOT is_item
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY id ORDER BY number ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM numbered
), hits AS (
    SELECT id, item_id, unnest(range(number, number + len(run))) AS hit
    FROM runs JOIN wanted ON word = run[1] AND ahead[: len(run)] = run
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
