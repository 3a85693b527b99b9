"""Reference SQL implementations, in DuckDB's dialect, of some of the corpus queries.

They use no index, compare every candidate pair and build every table in full, which makes them an independent check
on small tables with unique ids.
"""

# Given items (id) and symmetric links (id, peer), compute each item's degree and component id (minimum reachable id).
_COMPONENTS_SQL = """
reached(id, peer) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.peer FROM reached JOIN links ON links.id = reached.peer
),
classes AS (
    SELECT id, min(peer) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached
    GROUP BY id
)"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS peer
    FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE folded AS (
    SELECT doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded),
placed AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
items AS MATERIALIZED (SELECT id, count(shingle) AS size FROM folded LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS peer, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.id, peer
    FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = peer
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
),{_COMPONENTS_SQL}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN classes USING (id)
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Returns all columns of the scoring query except the neural model's score. Requires a folds (doc_id, held_out) table
# because DuckDB has no CRC-32. A space is used as the end-of-text token.
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
tokens AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS MATERIALIZED (SELECT DISTINCT lang, source FROM docs),
counted AS (SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL),
dense AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n, total::HUGEINT AS total
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)
),
shares AS MATERIALIZED (
    SELECT lang, source, term, n, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
        1 + 1000000000 * (total + 1) // sum(total + 1) OVER own AS q
    FROM dense
    WINDOW own AS (PARTITION BY lang, source)
),
summed AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term
    GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
),
priced AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN summed USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM priced
QUALIFY part = 'pair' OR rank <= 200
"""
