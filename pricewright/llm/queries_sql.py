"""DuckDB reference queries for the corpus jobs that can be expressed entirely in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DUPLICATE_LINE_REPORT = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS texts FROM documents),
lines AS (SELECT doc_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT_SQL}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS line_key
    FROM lines
),
judged AS (
    SELECT *, length(line_key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[k:k + 9] FOR k IN generate_series(1, greatest(len(words) - 9, 1))])
               AS phrase
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT doc_id, size, generate_subscripts(words, 1) AS place,
           unnest([words[k:k + size - 1] FOR k IN generate_series(1, len(words))]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM phrases)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM windows JOIN phrases USING (size, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

BENCHMARK_NEIGHBOURS = f"""
WITH terms AS (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM terms),
items AS (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms)))
           )::BIGINT AS score
    FROM postings JOIN items USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
