"""DuckDB equivalents of the corpus queries that can be fully expressed in plain SQL."""

DEDUPLICATED_LINES = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

MINHASH_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(IF(len(words) < 2, words,
               [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles
    FROM texts),
held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS start FROM sets
    UNION
    SELECT other, start FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(start) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def _build_assignment_sql(iteration: int) -> str:
    """Build the CTE that assigns each vector to its nearest centroid after ``iteration`` updates."""
    return f"""assigned_{iteration} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids_{iteration} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _build_centroid_update_sql(iteration: int) -> str:
    """Build the CTE that computes the centroids for the next k-means iteration."""
    return f"""centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n
        FROM assigned_{iteration} JOIN components USING (vec_id) GROUP BY ALL) USING (cluster, place))"""


EMBEDDING_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS MATERIALIZED (
    SELECT vec_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM vectors),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INTEGER - 1 AS cluster
    FROM vectors QUALIFY cluster < 8),
centroids_0 AS (SELECT cluster, place, x AS c FROM seeds JOIN components USING (vec_id)),
{"".join(f"{_build_assignment_sql(iteration)}, {_build_centroid_update_sql(iteration)}, " for iteration in range(10))} {_build_assignment_sql(10)},
digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN digests USING (cluster)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')),
                              '[^\x20\x09]+') AS words
    FROM documents),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
uses AS (
    SELECT lang, unnest([words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
    FROM pieces, range(1, 6) AS lengths(k)),
counts AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM uses GROUP BY ALL HAVING f >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, n,
           (1000::HUGEINT * c.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN sizes USING (lang)
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest w
WHERE NOT EXISTS (FROM counts c WHERE c.lang = w.lang AND c.phrase <> w.phrase AND c.f >= a
                                  AND contains(' ' || c.phrase || ' ', ' ' || w.phrase || ' '))
QUALIFY rank <= 2000
"""
