SELECT c.campaign_id,
       CAST(SUM(f.impression_count) AS BIGINT) AS impression_count, CAST(SUM(f.click_count) AS BIGINT) AS click_count,
       CAST(SUM(f.viewed_25_count) AS BIGINT) AS viewed_25_count, CAST(SUM(f.viewed_50_count) AS BIGINT) AS viewed_50_count,
       CAST(SUM(f.viewed_75_count) AS BIGINT) AS viewed_75_count, CAST(SUM(f.viewed_100_count) AS BIGINT) AS viewed_100_count
FROM stored_creative_days f
JOIN stored_creatives k ON f.creative_id = k.creative_id
JOIN stored_ad_orders o ON k.order_id = o.order_id
JOIN (SELECT DISTINCT campaign_id FROM stored_campaigns) c ON o.campaign_id = c.campaign_id
GROUP BY c.campaign_id
