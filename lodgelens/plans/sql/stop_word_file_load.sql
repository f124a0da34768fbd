-- The distinct lines of the stop word file.
SELECT word, count(*) AS times_listed, contains(word, '_') AS compound
FROM (SELECT unnest(regexp_split_to_array(word, '[\r\n]')) AS word FROM stop_words)
WHERE word <> ''
GROUP BY word
