SELECT nid, vid, raw_value AS field_fields_value FROM major_rows WHERE is_latest
