SELECT 'campaign' AS level, campaign_id AS entity_id, log_date, impression_count FROM stored_campaign_days
WHERE campaign_id NOT IN (SELECT campaign_id FROM stored_campaigns)
UNION ALL
SELECT 'order', order_id, log_date, impression_count FROM stored_order_days
WHERE order_id NOT IN (SELECT order_id FROM stored_ad_orders)
UNION ALL
SELECT 'creative', creative_id, log_date, impression_count FROM stored_creative_days
WHERE creative_id NOT IN (SELECT creative_id FROM stored_creatives)
