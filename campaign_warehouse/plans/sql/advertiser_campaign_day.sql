SELECT f.campaign_id, c.external_campaign_id, c.name AS campaign_name, c.advertiser_id, c.advertiser_name,
       f.log_date, CAST(to_timestamp(f.log_date) AT TIME ZONE 'UTC' AS DATE) AS day,
       f.impression_count, f.click_count, f.viewed_25_count, f.viewed_50_count, f.viewed_75_count,
       f.viewed_100_count
FROM stored_campaign_days f JOIN stored_campaigns c USING (campaign_id)
