"""Brute-force DuckDB reference SQL for some of the ``queries``, run against views named after the input tables."""

WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)
),
common AS (SELECT content, true AS goes FROM lines WHERE content <> '' GROUP BY 1 HAVING count(DISTINCT source) >= 5)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') END AS text,
       count(line) AS n_lines, count(goes) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN common USING (content)
GROUP BY doc_id
"""

EXACT_COPIES = r"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

CHAT_DIGESTS = r"""
WITH filled AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
turns AS (
    SELECT *, row_number() OVER chat AS number, role IS DISTINCT FROM lag(role) OVER chat OR number % 1000 = 1 AS opens,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS loss,
           length(text) + len(regexp_extract_all(text, '<\\*(turn|text|more|/turn)>')) AS escaped
    FROM filled
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY number)) AS turns_sha256,
       sum(length(loss))::BIGINT AS loss_chars, sha256(string_agg(loss, '' ORDER BY number)) AS loss_sha256,
       sum(escaped + length(CASE WHEN opens THEN '<turn>' || role || '<text></turn>' ELSE '<more>' END))::BIGINT
           AS formatted_chars,
       count(*) FILTER (opens) AS n_blocks
FROM turns
GROUP BY conv_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
tokens AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
),
windows AS (
    SELECT row_number() OVER () AS window_id, id AS item_id, words[head:head + 12] AS words
    FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 11, 2))) AS head FROM texts WHERE is_item)
),
slots AS MATERIALIZED (
    SELECT window_id, item_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS slot
    FROM windows
),
rarest AS (
    SELECT * FROM slots LEFT JOIN (SELECT word, count(*) AS uses FROM tokens GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY window_id ORDER BY uses NULLS FIRST, slot) = 1
),
wanted AS MATERIALIZED (
    SELECT *, origin + slot + shift AS place
    FROM (SELECT doc_id, window_id, place - slot AS origin, unnest([-1, 0, 1]) AS shift
          FROM tokens JOIN rarest USING (word))
    JOIN slots USING (window_id)
),
matches AS (
    SELECT doc_id, item_id, range(origin, origin + size) AS places, count(*) FILTER (shift = 0) = size AS is_exact
    FROM wanted JOIN tokens USING (doc_id, word, place)
    GROUP BY doc_id, window_id, item_id, origin, size HAVING count(DISTINCT slot) = size
),
found AS (
    SELECT id AS doc_id, any_value(len(words)) AS n_words,
           coalesce(len(list_distinct(flatten(list(places) FILTER (is_exact)))), 0) AS n_hit,
           coalesce(list_sort(list(DISTINCT item_id::VARCHAR) FILTER (is_exact)), []) AS items,
           count(DISTINCT item_id) AS matched
    FROM texts LEFT JOIN matches ON id = doc_id WHERE NOT is_item GROUP BY id
)
SELECT doc_id, n_words, n_hit, len(items) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, matched - len(items) AS n_near_items
FROM found
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT other, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
