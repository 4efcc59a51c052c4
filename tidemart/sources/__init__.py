"""Raw data sources: the raw tables and the telemetry landing folder."""
