SELECT coalesce(max(_loaded_at), TIMESTAMP '1900-01-01') FROM {views_after_first_run}
