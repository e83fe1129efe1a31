"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as test references."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
        unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), runs AS (
    SELECT doc_id, place, words[1 : width] AS run
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
