"""Build definitions, output locations, and build and deployment orchestration."""
