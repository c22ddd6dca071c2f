SELECT * EXCLUDE (unique_customers) FROM campaign_funnel
