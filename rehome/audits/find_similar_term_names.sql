WITH names AS (
    SELECT lower(rtrim(name, ' ')) AS folded, min(tid) AS tid
    FROM d_term_data WHERE trim(name, ' ') <> '' GROUP BY folded
),
-- Two different names are one edit apart if both are some head, at most one character, and some tail.
splits AS (
    SELECT tid, folded, left(folded, kept) AS head, substr(folded, kept + skipped + 1) AS tail
    FROM names, unnest(range(length(folded) + 1)) AS heads(kept), (VALUES (0), (1)) AS middles(skipped)
)
SELECT DISTINCT a.tid AS tid_a, b.tid AS tid_b, a.folded AS name_a, b.folded AS name_b
FROM splits a JOIN splits b USING (head, tail)
WHERE a.tid < b.tid
