"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
item_starts AS (SELECT *, least(len(words), 10) AS width, unnest(range(len(words) - width + 1)) AS item_word
                FROM items WHERE len(words) > 0),
windows AS (SELECT * EXCLUDE (words), words[item_word + 1 : item_word + width] AS run FROM item_starts),
doc_starts AS (SELECT *, unnest(range(len(words) - width + 1)) AS doc_word
               FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)),
hits AS (SELECT doc, doc_word, item, item_id, item_word, windows.width, doc_word - item_word AS shift,
                doc_word - row_number() OVER (PARTITION BY doc, item, doc_word - item_word ORDER BY doc_word) AS island
         FROM doc_starts JOIN windows ON run = words[doc_word + 1 : doc_word + doc_starts.width]),
quotes AS (SELECT DISTINCT doc, min(doc_word) AS doc_word, count(*) + width - 1 AS n_words, item_id,
                  min(item_word) AS item_word
           FROM hits GROUP BY doc, item, item_id, width, shift, island),
totals AS (SELECT doc, len(list_distinct(flatten(list(range(doc_word, doc_word + n_words))))) AS n_hit,
                  count(DISTINCT item_id) AS n_items, string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids,
                  max(n_words) AS longest_match, min(doc_word) AS first_hit
           FROM quotes GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
       coalesce(longest_match, 0) AS longest_match, first_hit
FROM docs LEFT JOIN totals USING (doc)
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""
