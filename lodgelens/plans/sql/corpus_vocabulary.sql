-- The terms of every corpus under both schemes, with their inverse document frequency.
SELECT scheme, corpus, term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
    CASE scheme WHEN 'smooth' THEN ln((1 + listed) / (1 + df)) + 1 ELSE log2(worded / df) END AS idf
FROM corpus_postings
JOIN (SELECT corpus, count(*) AS listed FROM corpora GROUP BY ALL) USING (corpus)
JOIN (
    SELECT scheme, corpus, count(DISTINCT listing_no) AS worded FROM corpus_postings GROUP BY ALL
) USING (scheme, corpus)
GROUP BY scheme, corpus, term, listed, worded
