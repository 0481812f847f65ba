-- The notions that the jobs' SQL statements share, under the default settings.
WITH RECURSIVE
posts AS (
    SELECT n.*, r.body, r.teaser,
           coalesce(string_split((SELECT min(dst) FROM d_url_alias WHERE src = 'node/' || n.nid), '/')[-1], '')
               AS post_name,
           CASE WHEN n.status = 1 THEN 'publish' ELSE 'private' END AS post_status,
           CASE WHEN created BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(created * 1000000) END AS post_date,
           CASE WHEN changed BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(changed * 1000000) END AS post_modified
    FROM d_node n JOIN d_node_revisions r ON r.vid = n.vid
    WHERE n.type = 'scholarship'
),
published AS (SELECT * FROM posts WHERE status = 1),
target_posts AS (
    SELECT nid AS id, coalesce(uid, 0) AS post_author, post_date,
           coalesce(body, '').replace('<p>&nbsp;</p>', '').replace('<p class="italic">&nbsp;</p>', '')
               AS post_content,
           coalesce(title, '') AS post_title, coalesce(teaser, '') AS post_excerpt,
           post_name, post_modified, 'post' AS post_type, post_status
    FROM posts
),
fates AS (
    SELECT n.nid,
           coalesce(p.post_status, CASE WHEN n.type = 'scholarship' THEN 'no_revision' END, 'other_type') AS fate
    FROM d_node n LEFT JOIN posts p ON p.nid = n.nid
),
body_links AS (
    SELECT n.nid, unnest(regexp_extract_all(r.body, 'href="/node/([0-9]{1,18})"', 1))::BIGINT AS target_nid
    FROM d_node n JOIN d_node_revisions r ON r.vid = n.vid
),
latest_fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(field_deadline_value[:10], '\d{4}-\d\d-\d\d')
                 AND field_deadline_value >= '0001'
                THEN try_cast(field_deadline_value[:10] AS DATE) END AS deadline,
           CASE WHEN regexp_full_match(field_expire_value[:10], '\d{4}-\d\d-\d\d')
                 AND field_expire_value >= '0001'
                THEN try_cast(field_expire_value[:10] AS DATE) END AS expires,
           regexp_replace(field_value_value, '[$, ]', '', 'g') AS bare_amount,
           CASE WHEN regexp_full_match(bare_amount, '\d{1,10}(\.\d\d?)?')
                THEN try_cast(bare_amount AS DECIMAL(12, 2)) END AS amount
    FROM d_content_type_scholarship
    QUALIFY row_number() OVER (PARTITION BY nid ORDER BY vid DESC) = 1
),
attributes AS (
    SELECT nid AS post_id, meta_key, meta_value, vid
    FROM latest_fields, (VALUES
        ('field_need_value', field_need_value, true),
        ('field_uf_value', field_uf_value, true),
        ('field_gpa_value', field_gpa_value::VARCHAR, false),
        ('field_deadline_value', field_deadline_value[:10], false),
        ('field_value_value', field_value_value, false),
        ('field_expire_value', field_expire_value, false)) AS fields(meta_key, meta_value, even_if_null)
    WHERE even_if_null OR meta_value IS NOT NULL
),
slugged_terms AS (
    SELECT *, lower(coalesce(name, '')) AS lowered,
           (CASE WHEN lowered LIKE '%(%)%' THEN string_split(lowered, '(')[1] || string_split(lowered, ')')[-1]
                 WHEN lowered LIKE '%)%' THEN lowered
                 ELSE string_split(lowered, '(')[1]
            END).replace(',', ' and').replace('&', 'and').replace(' ', '_') AS slug
    FROM d_term_data
),
used_terms AS (
    SELECT * FROM slugged_terms
    WHERE tid IN (SELECT tid FROM d_term_hierarchy) AND tid IN (SELECT tid FROM d_term_node)
),
categories AS (
    SELECT tid AS term_id, coalesce(name, '') AS name, slug, 0::BIGINT AS term_group, 'category' AS taxonomy,
           coalesce(description, '') AS description,
           (SELECT min(parent) FROM d_term_hierarchy h WHERE h.tid = used_terms.tid) AS parent
    FROM used_terms
),
category_links AS (SELECT DISTINCT nid, tid FROM d_term_node WHERE tid IN (SELECT tid FROM used_terms)),
degree_names(place, name) AS (VALUES (1, 'Undergraduate'), (2, 'Graduate'), (3, 'Professional')),
degree_links AS (
    SELECT DISTINCT sid AS object_id, name, lower(name) AS slug
    FROM d_search_index JOIN degree_names ON lower(rtrim(word, ' ')) = lower(name)
    WHERE type = 'field_15'
),
class_codes(code, label) AS (
    VALUES (1, 'High School Senior'), (2, 'College Freshman'), (3, 'College Sophomore'),
           (4, 'College Junior'), (5, 'College Senior'), (6, 'Graduate Student')
),
coded_rows AS (
    SELECT *, vid = max(vid) OVER (PARTITION BY field, nid) AS is_latest,
           CASE WHEN regexp_full_match(raw_value, ' *[+-]?\d+(\.\d*)? *')
                THEN try_cast(raw_value AS DOUBLE) END AS number
    FROM (SELECT 'class' AS field, nid, vid, field_class_value AS raw_value FROM d_content_field_class
          UNION ALL
          SELECT 'major', nid, vid, field_fields_value FROM d_content_field_fields)
),
class_rows AS (SELECT * FROM coded_rows LEFT JOIN class_codes ON code = number WHERE field = 'class'),
major_rows AS (SELECT * FROM coded_rows LEFT JOIN major_codes ON code = number WHERE field = 'major'),
staged_labels(post_id, meta_key, meta_value) AS (
    SELECT sid, 'field_degrees_value', word FROM d_search_index WHERE type = 'field_15'
    UNION ALL
    SELECT nid, 'field_class_value', label FROM class_rows WHERE is_latest AND raw_value IS NOT NULL
    UNION ALL
    SELECT nid, 'field_majors_value', coalesce(label, raw_value)
    FROM major_rows WHERE is_latest AND raw_value IS NOT NULL
),
class_links AS (
    SELECT DISTINCT nid AS object_id, label AS name, replace(lower(label), ' ', '_') AS slug
    FROM class_rows WHERE is_latest AND label IS NOT NULL
),
major_links AS (
    SELECT DISTINCT object_id, name, lower(name).replace(',', ' and').replace('&', 'and').replace(' ', '_') AS slug
    FROM (SELECT nid AS object_id,
                 min(coalesce(label, raw_value))
                     OVER (PARTITION BY lower(rtrim(coalesce(label, raw_value), ' '))) AS name
          FROM major_rows WHERE is_latest AND raw_value IS NOT NULL)
),
new_terms AS (
    SELECT 'degree' AS taxonomy, name, lower(name) AS slug, place FROM degree_names
    UNION SELECT 'class', name, slug, 4 FROM class_links
    UNION SELECT 'major', name, slug, 5 FROM major_links
),
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY term_id) AS term_taxonomy_id
    FROM (SELECT taxonomy, term_id AS source_tid, name, slug, term_group, description, parent, term_id
          FROM categories
          UNION ALL
          SELECT taxonomy, 0, name, slug, 0, '', 0,
                 (SELECT coalesce(max(term_id), 0) FROM categories) + row_number() OVER (ORDER BY place, name)
          FROM new_terms)
),
term_links AS (
    SELECT object_id, taxonomy, source_tid, name, term_taxonomy_id
    FROM (SELECT nid AS object_id, 'category' AS taxonomy, tid AS source_tid, name
          FROM category_links JOIN categories ON term_id = tid
          UNION ALL SELECT object_id, 'degree', 0, name FROM degree_links
          UNION ALL SELECT object_id, 'class', 0, name FROM class_links
          UNION ALL SELECT object_id, 'major', 0, name FROM major_links)
    JOIN vocabulary USING (taxonomy, source_tid, name)
),
site_report AS (
    SELECT target_table, count(chars) AS row_count, coalesce(sum(chars), 0)::BIGINT AS text_chars
    FROM unnest(['wp_posts', 'wp_postmeta', 'wp_terms', 'wp_term_taxonomy', 'wp_term_relationships',
                 'wp_comments', 'wp_links']) AS targets(target_table)
    LEFT JOIN (
        SELECT 'wp_posts' AS target_table,
               length(concat(post_content, post_title, post_excerpt, post_name, post_type, post_status)) AS chars
        FROM target_posts
        UNION ALL SELECT 'wp_postmeta', length(concat(meta_key, meta_value)) FROM attributes
        UNION ALL SELECT 'wp_terms', length(name || slug) FROM vocabulary
        UNION ALL SELECT 'wp_term_taxonomy', length(taxonomy || description) FROM vocabulary
        UNION ALL SELECT 'wp_term_relationships', 0 FROM term_links
    ) USING (target_table)
    GROUP BY target_table
),
climbs(tid, ancestor_tid, visited) AS (
    SELECT tid, parent, [parent] FROM d_term_hierarchy WHERE parent <> 0
    UNION ALL
    SELECT c.tid, h.parent, list_append(visited, h.parent)
    FROM climbs c JOIN d_term_hierarchy h ON h.tid = c.ancestor_tid
    WHERE h.parent <> 0 AND NOT list_contains(visited, h.parent)
),
reaches AS (SELECT tid, ancestor_tid, min(len(visited))::INTEGER AS distance FROM climbs GROUP BY ALL),
tree AS (
    SELECT tid, coalesce(name, '') AS name,
           (SELECT min(parent) FROM d_term_hierarchy h WHERE h.tid = d.tid) AS parent
    FROM d_term_data d
),
tree_walks(tid, at_tid, parent, visited, path) AS (
    SELECT tid, tid, parent, [tid], name FROM tree
    UNION ALL
    SELECT w.tid, t.tid, t.parent, list_append(visited, t.tid), t.name || ' > ' || path
    FROM tree_walks w JOIN tree t ON t.tid = w.parent
    WHERE w.parent <> 0 AND NOT list_contains(visited, t.tid)
)
