SELECT tid, row_number() OVER (PARTITION BY tid ORDER BY amount DESC, nid)::INTEGER AS place, nid AS id,
       coalesce(title, '') AS title, amount
FROM published JOIN latest_fields USING (nid) JOIN category_links USING (nid)
WHERE amount IS NOT NULL
QUALIFY place <= 3
