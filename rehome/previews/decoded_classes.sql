SELECT nid, vid, raw_value AS field_class_value, label FROM class_rows
