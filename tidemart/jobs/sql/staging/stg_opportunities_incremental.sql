SELECT * EXCLUDE (lead_source) FROM {merge_append_new_column}
