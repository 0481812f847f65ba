SELECT post_author, count(*) AS post_count, count(*) FILTER (post_status = 'publish') AS published_count,
       min(post_date) AS first_post, max(post_modified) AS last_modified
FROM target_posts
GROUP BY post_author
