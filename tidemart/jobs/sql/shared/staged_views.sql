SELECT * EXCLUDE (device) FROM {staged_views_with_device}
