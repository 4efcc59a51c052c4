FROM {project_full_refresh}
