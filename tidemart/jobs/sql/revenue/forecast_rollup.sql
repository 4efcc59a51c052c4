SELECT level,
       if(level IN ('month_bucket', 'month'), CAST(date_trunc('month', close_date) AS DATE), NULL)
           AS close_month,
       if(level IN ('month_bucket', 'bucket'), pipeline_stage_bucket, NULL) AS bucket,
       count(*) AS deals, count(*) - count(amount) AS unpriced_deals,
       coalesce(sum(amount), 0) AS amount, coalesce(sum(weighted_amount), 0) AS weighted_amount
FROM {revenue_mart_build}, (VALUES ('month_bucket'), ('month'), ('bucket'), ('total')) levels(level)
GROUP BY 1, 2, 3
