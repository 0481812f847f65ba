SELECT src, dst, CASE WHEN dst[11] = '/' THEN dst[12:] ELSE dst END AS undated FROM d_url_alias
