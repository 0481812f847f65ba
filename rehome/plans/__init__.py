"""DataFrame definitions of the target site's posts, attributes and taxonomies, shared across jobs."""
