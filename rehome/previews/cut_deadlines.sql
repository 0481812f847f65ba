SELECT vid, field_deadline_value, field_deadline_value[:10] AS deadline FROM d_content_type_scholarship
