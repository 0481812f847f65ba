WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id,
                 unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                UNION ALL SELECT true, item_id, max(text) FROM benchmark WHERE item_id IS NOT NULL GROUP BY item_id))
    GROUP BY ALL
),
lengths AS (SELECT id, sum(tf) AS n FROM terms WHERE NOT is_item GROUP BY id),
corpus AS (SELECT count(*) AS documents, sum(n) AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms, corpus WHERE NOT is_item GROUP BY term, documents
),
scores AS (
    SELECT q.id AS item_id, d.id AS doc_id,
           sum(q.tf * w * (1000000000 * d.tf // (1000 * d.tf + 12 * (75 + 25 * n * documents // total))))::BIGINT
               AS score
    FROM terms q JOIN terms d USING (term) JOIN weights USING (term) JOIN lengths ON lengths.id = d.id, corpus
    WHERE q.is_item AND NOT d.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
