"""Brute-force DuckDB SQL reference queries that compute the expected results for some of ``llm.queries``."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

TEXT_COUNTS_SQL = f"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
    list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
  FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five FROM placed),
repeated AS (FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place - back) AS total FROM repeated, range(5) steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(total, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH RECURSIVE lines AS (
  SELECT *, regexp_extract_all(line, {_WORD_PATTERN}) AS raw, [regexp_matches(x, '[0-9]') FOR x IN raw] AS numeric,
    IF(list_bool_and(numeric), raw, [IF(regexp_matches(x, '[0-9]'), '<*>', x) FOR x IN raw]) AS tokens,
    array_to_string(tokens, ' ') AS form, (len(tokens), tokens[:2]) AS leaf
  FROM (
    SELECT doc_id, content, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, md5(text) AS content, string_split(text, chr(10)) AS parts FROM documents))),
forms AS (
  SELECT leaf, form, tokens, greatest(3, (3 * len(tokens) + 4) // 5) AS needed, count(*) AS n_lines
  FROM lines WHERE len(tokens) > 0 GROUP BY ALL),
passes(form, goes, again) AS (
  SELECT form, false, true FROM forms
  UNION ALL (
    WITH remaining AS (FROM forms WHERE form IN (SELECT form FROM passes WHERE again AND NOT goes)),
    placed AS (
      SELECT *, count(*) OVER same AS n_forms, sum(n_lines) OVER same AS support
      FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM remaining)
      WINDOW same AS (PARTITION BY leaf, place, token)),
    ranked AS (
      SELECT leaf, form, needed, list(place || ' ' || token ORDER BY n_forms DESC, place) AS common
      FROM placed WHERE support >= 10 GROUP BY ALL HAVING count(*) >= needed),
    signatures AS (
      SELECT leaf, form, common[:passed - 1] || common[passed + 1:needed + 1] AS signature
      FROM (SELECT *, unnest(range(3, needed + 2)) AS passed FROM ranked)
      WHERE len(signature) = needed
      UNION ALL SELECT leaf, form, common[:2] || common[len(common) - needed + 3:] FROM ranked
      UNION ALL SELECT leaf, form, tokens FROM remaining WHERE len(tokens) < needed),
    spread AS (
      SELECT leaf, signature, count(DISTINCT content) >= 10 AS recurs
      FROM lines JOIN signatures USING (leaf, form) GROUP BY ALL)
    SELECT form, bool_or(recurs), bool_or(bool_or(recurs)) OVER (PARTITION BY leaf)
    FROM signatures JOIN spread USING (leaf, signature) GROUP BY leaf, form)),
judged AS (SELECT *, coalesce(form IN (SELECT form FROM passes WHERE goes), false) AS goes FROM lines)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_dropped,
  IF(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''), NULL) AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def _build_shingles_sql(table: str, key: str, widths: str) -> str:
    return rf"""(
    SELECT DISTINCT {key}, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM (
      SELECT *, unnest({widths}) AS width
      FROM (SELECT {key}, regexp_extract_all(lower(text), '[^[:punct:]\x20\x09-\x0D]+') AS words FROM {table}))
    WHERE width > 0)"""


BENCHMARK_MATCHES_SQL = f"""
WITH wanted AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS size
  FROM {_build_shingles_sql("benchmark", "item_id", "[least(len(words), 5)]")}),
found AS (
  SELECT doc_id, item_id, count(*) / size AS share
  FROM wanted
  JOIN {_build_shingles_sql("documents", "doc_id", "(SELECT list(DISTINCT len(shingle)) FROM wanted)")} USING (shingle)
  GROUP BY doc_id, item_id, size
  HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(share) > 0 AS contaminated,
  coalesce(list(item_id ORDER BY item_id) FILTER (item_id NOTNULL), []) AS item_ids,
  coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
