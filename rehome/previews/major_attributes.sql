SELECT * FROM staged_labels WHERE meta_key = 'field_majors_value'
