-- The vocabulary of both indexes.
SELECT scheme, term, df, occurrences, idf FROM corpus_vocabulary WHERE corpus = 'above 5'
