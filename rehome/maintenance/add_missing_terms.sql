WITH missing AS (
    SELECT min(name) AS name
    FROM (SELECT name FROM d_term_data UNION SELECT name FROM degree_names)
    WHERE trim(name, ' ') <> ''
      AND lower(rtrim(name, ' ')) NOT IN (SELECT lower(rtrim(name, ' ')) FROM target_terms)
    GROUP BY lower(rtrim(name, ' '))
)
SELECT (SELECT coalesce(max(term_id), 0) FROM target_terms) + row_number() OVER (ORDER BY name) AS term_id,
       name, lower(name).replace(',', ' and').replace('&', 'and').replace(' ', '_') AS slug,
       0::BIGINT AS term_group
FROM missing
