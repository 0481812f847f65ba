SELECT * FROM target_posts
