"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = r"""
WITH spaced AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW copies AS (PARTITION BY text)
"""

BOILERPLATE_LINES = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM numbered),
judged AS (SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes FROM lines)
SELECT doc_id, count(*) FILTER (goes) AS n_removed,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS i FROM split WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
starts AS (SELECT doc_id, words, generate_subscripts(words, 1) AS i FROM split),
windows AS (SELECT doc_id, i, words[i] AS word, words[i:i + 34] AS run FROM starts),
counted AS (SELECT doc_id, i, word, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
