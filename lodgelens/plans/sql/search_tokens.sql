-- The tokens of listings and queries under both schemes, stop words included.
SELECT 'smooth' AS scheme, source, text_no,
    unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term
FROM all_texts
WHERE source <> 'review'
UNION ALL
SELECT 'log2', source, text_no, lower(regexp_replace(token, '[0-9]', '', 'g')) AS term
FROM segmented_tokens
WHERE source <> 'review' AND NOT regexp_full_match(term, '[,.\-:;?%()+/''&]?')
