"""DuckDB SQL reference implementations of selected corpus queries. Assumes unique ids."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _ASCII_LOWER.format("coalesce(text, '')")
_LOWER_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LINE_KEY = _ASCII_LOWER.format(
    r"regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWER_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)
),
phrases AS (
    SELECT doc_id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM docs, (SELECT DISTINCT width FROM windows)
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, item_list IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM (SELECT *, {_LINE_KEY} AS line_key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM places
),
judged AS (
    SELECT doc_id, word, place, place + 20 <= size
           AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: coalesce(x, 0)::DOUBLE) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON target = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id, vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
"""
