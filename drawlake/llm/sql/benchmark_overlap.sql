WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts(is_item, id, text)
), phrases AS (
    SELECT id AS item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT len(phrase) AS size FROM phrases) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM runs JOIN phrases USING (phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
