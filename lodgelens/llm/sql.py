"""DuckDB reference queries for the jobs that can be expressed entirely in SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, text_hash, line,
           regexp_replace(line, '[\x20\x09-\x0D]+', '', 'g') AS squeezed,
           regexp_replace(lower(squeezed), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT doc_id, source, md5(text) AS text_hash, unnest(string_split(text, chr(10))) AS line
        FROM texts
    )
    WHERE squeezed <> ''
), counted_lines AS (
    SELECT *, count(DISTINCT text_hash) OVER (PARTITION BY source, normalised) AS line_documents,
           count(DISTINCT text_hash) OVER (PARTITION BY source) AS host_documents
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (boilerplate) AS n_removed_lines,
           sum(length(squeezed)) FILTER (boilerplate) AS removed_chars
    FROM (
        SELECT *, line_documents > 10 AND 500 * line_documents > host_documents AS boilerplate
        FROM counted_lines
    )
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (
        SELECT doc_id, place FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ), range(3) AS shifts(shift)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(removed_chars, 0)::BIGINT AS removed_chars
    FROM texts LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed OR 2 * removed_chars > word_chars) AS kept,
       n_removed_lines, removed_chars, 2 * removed_chars > word_chars AS depleted
FROM measured
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), items AS (
    SELECT id, words, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, width, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1 : i + width], ' ')
    )) AS passage
    FROM items
), document_windows AS (
    SELECT id, width, unnest(range(len(words) - width + 1)) AS place, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1 : i + width], ' ')
    )) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (
        SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (width, passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_list, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
