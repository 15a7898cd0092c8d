SELECT 'campaign' AS level, external_campaign_id AS external_id, max(campaign_id) AS surrogate_id,
       count(*) AS copies
FROM stored_campaigns GROUP BY external_campaign_id
UNION ALL
SELECT 'order', external_order_id, max(order_id), count(*)
FROM stored_ad_orders GROUP BY external_order_id
UNION ALL
SELECT 'creative', external_creative_id, max(creative_id), count(*)
FROM stored_creatives GROUP BY external_creative_id
