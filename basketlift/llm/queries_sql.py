"""Brute-force DuckDB versions of the reports that can be expressed in SQL, used as reference results in tests."""

WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Reads `items` (id) and the symmetric edge list `links` (id, other); defines `groups` (id, n_links, component_id).
CONNECTED_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other),
groups AS (
    SELECT id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links, min(other) AS component_id
    FROM reach GROUP BY id)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id FROM embeddings),
vectors AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b ON a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.95),
{CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

SHINGLE_NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id AS id, {WORDS.format(text=LOWER_CASE)} AS words FROM documents),
words AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle FROM words
    WINDOW ahead AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
items AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
meetings AS (
    SELECT a.id, b.id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.id <> b.id GROUP BY ALL),
links AS (
    SELECT a.id, other FROM meetings JOIN items a USING (id) JOIN items b ON b.id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)),
{CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN groups USING (id)"""


# Quantises embeddings to floor(scale * x), dropping any with a null or non-finite component.
INTEGER_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT vec_id, [floor({scale} * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""

# One k-means iteration: reads `centroids_{this}` (cluster, place, value); defines `members_{this}`, `centroids_{next}`.
CLUSTERING_ROUND_CTE = """
members_{this} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - value) * (x - value))::BIGINT AS distance
    FROM components JOIN centroids_{this} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
centroids_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, value)::BIGINT AS value
    FROM centroids_{this} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n FROM components JOIN members_{this} USING (vec_id)
        GROUP BY ALL) USING (cluster, place))"""

EMBEDDING_CLUSTERS = f"""
WITH {INTEGER_VECTORS_CTE.format(scale=64)},
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM vectors WHERE len(vector) = 64),
centroids_0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, place, x AS value
    FROM components QUALIFY cluster < 16),
{", ".join(CLUSTERING_ROUND_CTE.format(this=number, next=number + 1) for number in range(4))},
digests AS (
    SELECT cluster, sha256(string_agg(value, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM members_3 JOIN digests USING (cluster)"""

NEAREST_EMBEDDINGS = f"""
WITH {INTEGER_VECTORS_CTE.format(scale=256)},
scores AS (
    SELECT a.vec_id AS query_id, b.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.vector, b.vector)]), 0)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

INFILLING_AUDIT = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
        [('0x' || sha256('42:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, coalesce(array_to_string(units[1 : low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1 : n], ''), '') AS tail
    FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle) ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts"""
