WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents
), words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
        count(*) AS n
    FROM runs WHERE length(run) >= 6 GROUP BY ALL HAVING count(*) >= 5
), gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), near AS (
    SELECT p.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM pairs p JOIN words w ON w.word = p.other GROUP BY ALL
), formed AS (
    SELECT word, CASE WHEN best_n >= 5 * n THEN best END AS form, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN best_n >= 5 * n THEN best_n END AS form_n
    FROM words LEFT JOIN near USING (word)
), chains AS (
    SELECT word, word AS root, form AS beyond FROM formed
    UNION ALL SELECT c.word, f.word, f.form FROM chains c JOIN formed f ON f.word = c.beyond
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE beyond IS NULL
