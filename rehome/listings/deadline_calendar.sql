SELECT tid, date_trunc('month', deadline)::DATE AS deadline_month, count(*) AS post_count,
       count(*) FILTER (field_need_value = '1') AS need_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM published JOIN latest_fields USING (nid) JOIN category_links USING (nid)
WHERE deadline IS NOT NULL
GROUP BY ALL
