SELECT src, dst, string_split(dst, '/')[-1] AS basename FROM d_url_alias
