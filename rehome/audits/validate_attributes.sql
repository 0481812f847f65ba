SELECT nid,
       CASE WHEN field_need_value IN ('0', '1') THEN field_need_value = '1' END AS need,
       CASE WHEN field_uf_value IN ('0', '1') THEN field_uf_value = '1' END AS own_award,
       CASE WHEN field_gpa_value BETWEEN 0 AND 4 THEN field_gpa_value END AS gpa,
       deadline, expires, amount,
       concat_ws(',',
           CASE WHEN deadline IS NULL AND field_deadline_value <> '' THEN 'field_deadline_value' END,
           CASE WHEN expires IS NULL AND field_expire_value <> '' THEN 'field_expire_value' END,
           CASE WHEN field_gpa_value NOT BETWEEN 0 AND 4 THEN 'field_gpa_value' END,
           CASE WHEN field_need_value NOT IN ('', '0', '1') THEN 'field_need_value' END,
           CASE WHEN field_uf_value NOT IN ('', '0', '1') THEN 'field_uf_value' END,
           CASE WHEN amount IS NULL AND field_value_value <> '' THEN 'field_value_value' END) AS bad_fields
FROM latest_fields
