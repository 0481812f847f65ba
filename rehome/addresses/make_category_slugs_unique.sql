WITH named AS (SELECT term_id, coalesce(nullif(slug, ''), term_id::VARCHAR) AS base_slug FROM categories),
-- A slug needs at most one number for each of its categories and for each slug that extends it.
demand AS (
    SELECT base_slug, count(*) AS numbers
    FROM (SELECT base_slug FROM named UNION ALL SELECT regexp_replace(base_slug, '-\d+$', '') FROM named)
    GROUP BY base_slug
),
free AS (
    SELECT base_slug, base_slug || '-' || number AS slug,
           1 + row_number() OVER (PARTITION BY base_slug ORDER BY number) AS turn
    FROM demand, unnest(range(2, numbers + 1)) AS tried(number)
    WHERE base_slug || '-' || number NOT IN (SELECT base_slug FROM named)
)
SELECT term_id, base_slug, coalesce(slug, base_slug) AS slug
FROM (SELECT *, row_number() OVER (PARTITION BY base_slug ORDER BY term_id) AS turn FROM named)
LEFT JOIN free USING (base_slug, turn)
