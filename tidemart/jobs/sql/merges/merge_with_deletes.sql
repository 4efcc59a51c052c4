FROM {stg_opportunities_incremental}
ANTI JOIN (FROM {deal_batch} WHERE is_deleted) USING (opportunity_id)
