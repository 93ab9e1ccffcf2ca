"""Equivalent DuckDB queries for the corpus jobs that can be expressed entirely in SQL."""

BENCHMARK_HITS_SQL = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), ahead AS (
  SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                             ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
  FROM (SELECT is_item, id, len(words) AS n, unnest(words) AS word,
               unnest(range(len(words))) AS place FROM worded)
), runs AS (
  SELECT is_item, id, n, place, width, array_to_string(run[1:width], ' ') AS run
  FROM ahead JOIN widths ON place + width <= n
), hits AS (
  SELECT doc.id, item.id::varchar AS item, unnest(range(doc.place, doc.place + doc.width)) AS place
  FROM runs doc JOIN runs item USING (run)
  WHERE item.is_item AND NOT doc.is_item AND item.width = least(item.n, 13)
), found AS (
  SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
  FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
"""
