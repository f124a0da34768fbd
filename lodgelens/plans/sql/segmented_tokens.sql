-- The tokens of all texts, by greedy longest match. The scan starts afresh at every piece that no
-- earlier match reaches over, which keeps the recursion shallow.
WITH RECURSIVE pieces AS (
    SELECT source, text_no, generate_subscripts(cut, 1) AS place, unnest(cut) AS piece
    FROM (
        SELECT *, regexp_extract_all(nfc_normalize(text), '[\pL\pN_]+|[^\t-\r\x85\pZ]') AS cut
        FROM all_texts
    )
), runs AS (
    SELECT *,
        piece || '_' || lead(piece, 1) OVER scan AS two,
        two || '_' || lead(piece, 2) OVER scan AS three,
        three || '_' || lead(piece, 3) OVER scan AS four
    FROM pieces
    WINDOW scan AS (PARTITION BY source, text_no ORDER BY place)
), longest AS (
    SELECT *,
        CASE WHEN lower(four) IN (SELECT word FROM compound_words) THEN 4
            WHEN lower(three) IN (SELECT word FROM compound_words) THEN 3
            WHEN lower(two) IN (SELECT word FROM compound_words) THEN 2
            ELSE 1 END AS syllables
    FROM runs
), marked AS MATERIALIZED (
    SELECT source, text_no, place, syllables, [piece, two, three, four][syllables] AS token,
        coalesce(max(place + syllables) OVER earlier, 0) > place AS overlapped
    FROM longest
    WINDOW earlier AS (
        PARTITION BY source, text_no ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), taken AS (
    SELECT * FROM marked WHERE NOT overlapped
    UNION ALL
    SELECT m.*
    FROM taken t JOIN marked m USING (source, text_no)
    WHERE m.overlapped AND m.place = t.place + t.syllables
)
SELECT source, text_no, place, token, syllables FROM taken
