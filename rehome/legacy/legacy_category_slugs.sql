WITH spans AS (
    SELECT tid, lowered, strpos(lowered, '(') AS opening,
           CASE WHEN contains(lowered, ')') THEN length(string_split(lowered, ')')[-1]) ELSE 0 END AS tail,
           CASE WHEN opening > 0 THEN lowered[opening:strlen(lowered) - tail] ELSE '' END AS span
    FROM used_terms
)
SELECT tid AS term_id,
       replace(lowered, span, '').replace(',', ' and').replace('&', 'and').replace(' ', '_') AS legacy_slug
FROM spans
