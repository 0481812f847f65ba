WITH records(source_table, record) AS (
    SELECT 'd_node', to_json(t) FROM d_node t
    UNION ALL SELECT 'd_node_revisions', to_json(t) FROM d_node_revisions t
    UNION ALL SELECT 'd_url_alias', to_json(t) FROM d_url_alias t
    UNION ALL SELECT 'd_term_data', to_json(t) FROM d_term_data t
    UNION ALL SELECT 'd_term_hierarchy', to_json(t) FROM d_term_hierarchy t
    UNION ALL SELECT 'd_term_node', to_json(t) FROM d_term_node t
    UNION ALL SELECT 'd_search_index', to_json(t) FROM d_search_index t
    UNION ALL SELECT 'd_content_field_class', to_json(t) FROM d_content_field_class t
    UNION ALL SELECT 'd_content_field_fields', to_json(t) FROM d_content_field_fields t
    UNION ALL SELECT 'd_content_type_scholarship', to_json(t) FROM d_content_type_scholarship t
),
cells AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, record, record ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN records ON source_table = table_name
    WHERE starts_with(table_name, 'd_')
)
SELECT table_name AS source_table, column_name, count(record) AS row_count,
       count(record) - count(cell) AS null_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, ' *')) END AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_matches(cell, '[^\x00-\x7f]')) END AS non_ascii_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_chars,
       CASE WHEN is_text THEN max(strlen(cell)) END AS max_bytes
FROM cells
GROUP BY table_name, column_name, is_text
