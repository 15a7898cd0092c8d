SELECT f.order_id, o.campaign_id, f.log_date, f.impression_count, f.click_count, f.viewed_25_count,
       f.viewed_50_count, f.viewed_75_count, f.viewed_100_count
FROM stored_order_days f
JOIN stored_ad_orders o ON f.order_id = o.order_id
WHERE o.campaign_id IN (SELECT campaign_id FROM stored_campaigns)
