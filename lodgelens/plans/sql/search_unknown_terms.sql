-- Query terms that no searchable listing holds.
SELECT scheme, term, count(*) AS requests, count(*) FILTER (known_terms = 0) AS dead_requests
FROM (
    SELECT scheme, term, df, count(df) OVER (PARTITION BY scheme, text_no) AS known_terms
    FROM search_terms LEFT JOIN term_dictionary USING (scheme, term)
    WHERE source = 'query'
)
WHERE df IS NULL
GROUP BY scheme, term
