SELECT nid AS id, expires,
       CASE WHEN expires < DATE '2017-11-01' THEN 'private' ELSE posts.post_status END AS post_status,
       (status = 1 AND expires < DATE '2017-11-01') IS TRUE AS unpublished
FROM posts LEFT JOIN latest_fields USING (nid)
