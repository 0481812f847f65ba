SELECT * FROM staged_labels WHERE meta_key = 'field_class_value'
