"""The queries that SQL can state, written the plain way for DuckDB. Tests compare the two."""

_SPLIT_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url
  FROM pages
), urls AS (
  SELECT page_id, {_ASCII_LOWER_SQL.format("url.host")} AS host, url.path FROM parts
)
SELECT u.*, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_VERDICTS_SQL = f"""
WITH docs AS (
  SELECT doc_id, source, coalesce(text, '') AS body, {_SPLIT_WORDS_SQL.format("body")} AS words,
    count(*) OVER (PARTITION BY source) AS host_size
  FROM documents
), lines AS (
  SELECT *, {_SPLIT_WORDS_SQL.format("translate(lower(line), '123456789', '000000000')")} AS normal
  FROM (
    SELECT doc_id, source, host_size, unnest(split(body, chr(10))) AS line,
      unnest(range(len(split(body, chr(10)))))::INT AS line_no
    FROM docs
  )
  WHERE len(normal) > 0
), line_counts AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
    list(line_no ORDER BY line_no) FILTER (is_frequent) AS removed,
    sum(len(normal)) FILTER (is_frequent)::BIGINT AS words_removed
  FROM (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders,
      holders > 10 OR holders > 2 AND 2 * holders > host_size AS is_frequent
    FROM lines
  )
  GROUP BY doc_id
), repeated_windows AS (
  SELECT doc_id, start
  FROM (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
  )
  QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
  SELECT doc_id, count(DISTINCT start + step) AS covered
  FROM repeated_windows, range(8) steps(step)
  GROUP BY doc_id
), measured AS (
  SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    coalesce(removed, []) AS removed_lines,
    n_words - coalesce(words_removed, 0) AS n_words_left
  FROM docs LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (removed_lines, n_words_left),
  NOT base_failed AND n_words_left >= 20 AND 4 * n_words_left >= n_words AS kept,
  removed_lines, n_words_left
FROM measured
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM (SELECT doc_id, {_SPLIT_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words FROM documents)
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
  FROM words
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), links AS (
  SELECT a, b
  FROM (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
  )
  JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
