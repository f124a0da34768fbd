-- Once all reviews have arrived, the live top words are those of the whole table.
SELECT * FROM top_words_high_low
