SELECT ccn, categories.* FROM {clean_roster} JOIN {normalize_categories} categories USING (row_no) WHERE ccn IS NOT NULL
