SELECT tid AS term_id, coalesce(name[:200], '') AS name, slug[:200] AS slug, 0::BIGINT AS term_group
FROM slugged_terms
