"""Brute-force reference implementations of some of the predefined queries, in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[i : i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL.format(text="text"))} AS words FROM documents)
), held AS (
    SELECT id, len(shingles) AS n, unnest(shingles) AS shingle FROM nodes
), links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM held x JOIN held y USING (shingle)
    GROUP BY x.id, y.id, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       id = min(other) AS kept
FROM nodes JOIN reached USING (id) GROUP BY id
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.93
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id
"""

# Reference for the leading columns of `queries.quality_verdicts`.
BASE_MEASUREMENTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF len({_WORDS_SQL.format(text="line")}) > 0] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, i
    FROM (SELECT doc_id, unnest([{{'i': i, 'three': words[i : i + 2]}}
                                 FOR i IN range(1, len(words) - 1)], max_depth := 2) FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM repeated_windows) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# Reference for the leading columns of `queries.url_verdicts`.
MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id,
           {_LOWERCASE_SQL.format(text="regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, start) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""
