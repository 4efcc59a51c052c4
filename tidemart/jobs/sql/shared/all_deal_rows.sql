FROM raw_opportunities UNION ALL SELECT * EXCLUDE (lead_source) FROM opportunity_syncs
