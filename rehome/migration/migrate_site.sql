SELECT target_table, row_count, text_chars FROM site_report
