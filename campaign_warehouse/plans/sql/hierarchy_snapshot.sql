SELECT k.creative_id, k.external_creative_id, k.name AS creative_name, k.preview_url, k.order_id,
       o.external_order_id, o.name AS order_name, o.campaign_id, c.external_campaign_id, c.name AS campaign_name,
       c.advertiser_id, c.advertiser_name
FROM stored_creatives k
LEFT JOIN stored_ad_orders o ON k.order_id = o.order_id
LEFT JOIN stored_campaigns c ON o.campaign_id = c.campaign_id
