-- The revenue mart of "deals" and "accounts".
SELECT opportunity_id, d.account_id, account_name, industry, customer_tier, billing_state,
       owner_id, stage_name, amount, close_date, d.created_date,
       close_date - CAST(d.created_date AS DATE) AS days_to_close,
       coalesce(bucket, 'Late Stage') AS pipeline_stage_bucket,
       CAST(round(CAST(amount AS DECIMAL(30, 2)) * coalesce(weight, 0.50), 2) AS DECIMAL(18, 2))
           AS weighted_amount
FROM deals d
LEFT JOIN accounts USING (account_id)
LEFT JOIN (
    -- Each accepted stage with its bucket and forecast weight.
    VALUES ('PROSPECTING', 'Early Stage', 0.10),
           ('QUALIFICATION', 'Early Stage', 0.25),
           ('NEGOTIATION', 'Late Stage', 0.60),
           ('CLOSED WON', 'Closed', 1.00),
           ('CLOSED LOST', 'Closed', 0.00)
) stages(stage_name, bucket, weight) USING (stage_name)
