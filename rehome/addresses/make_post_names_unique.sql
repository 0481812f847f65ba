WITH named AS (SELECT nid AS id, coalesce(nullif(lower(post_name), ''), nid::VARCHAR) AS base_name FROM posts),
-- A name needs at most one number for each of its posts and for each name that extends it.
demand AS (
    SELECT base_name, count(*) AS numbers
    FROM (SELECT base_name FROM named UNION ALL SELECT regexp_replace(base_name, '-\d+$', '') FROM named)
    GROUP BY base_name
),
free AS (
    SELECT base_name, base_name || '-' || number AS post_name,
           1 + row_number() OVER (PARTITION BY base_name ORDER BY number) AS turn
    FROM demand, unnest(range(2, numbers + 1)) AS tried(number)
    WHERE base_name || '-' || number NOT IN (SELECT base_name FROM named)
)
SELECT id, base_name, coalesce(post_name, base_name) AS post_name
FROM (SELECT *, row_number() OVER (PARTITION BY base_name ORDER BY id) AS turn FROM named)
LEFT JOIN free USING (base_name, turn)
