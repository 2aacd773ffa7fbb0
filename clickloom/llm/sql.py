"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"""words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

# Connected components via transitive closure. Requires ``links(a, b)`` edges in both directions.
_REACH = """reach(a, b) AS (
    SELECT a, b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
linked AS (
    SELECT * FROM (SELECT a, min(b) AS smallest FROM reach GROUP BY a)
    JOIN (SELECT a, count(*) AS n FROM links GROUP BY a) USING (a))"""


def _count_in_other_docs(ngram: str) -> str:
    return f"count(*) OVER (PARTITION BY {ngram}) - count(*) OVER (PARTITION BY doc_id, {ngram})"


BACKOFF_SCORES = f"""
WITH {_WORDS},
tokens AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place,
           greatest((SELECT sum(len(words)) FROM words) - len(words), 1) AS total
    FROM words),
grams AS (
    SELECT *, lag(c, 2) OVER own AS a, lag(c) OVER own AS b FROM tokens
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT *, {_count_in_other_docs("c")} AS one, if(place > 1, {_count_in_other_docs("b, c")}, 0) AS two,
           if(place > 2, {_count_in_other_docs("a, b, c")}, 0) AS three
    FROM grams),
scored AS (
    SELECT doc_id, sign(one) + sign(two) + sign(three) AS matched,
           pow(0.4, least(place, 3) - matched)
           * CASE matched WHEN 3 THEN three / lag(two) OVER own WHEN 2 THEN two / lag(one) OVER own
                          ELSE greatest(one, 1) / total END AS score
    FROM counted WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity,
       count(*) FILTER (matched = 0) AS n_unseen, count(*) FILTER (matched = 1) AS n_unigram,
       count(*) FILTER (matched = 2) AS n_bigram, count(*) FILTER (matched = 3) AS n_trigram
FROM words LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE {_WORDS},
sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct(
        [array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
    )) AS shingles FROM words),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle) WHERE a != b
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))),
{_REACH}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       coalesce(n, 0) AS n_links
FROM sets LEFT JOIN linked ON doc_id = a"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a != b AND if(len(x.v) = len(y.v), list_cosine_similarity(x.v, y.v) >= 0.98, false)),
{_REACH}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN linked ON vec_id = a"""
