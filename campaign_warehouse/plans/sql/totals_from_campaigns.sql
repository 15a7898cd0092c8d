SELECT campaign_id,
       CAST(SUM(impression_count) AS BIGINT) AS impression_count, CAST(SUM(click_count) AS BIGINT) AS click_count,
       CAST(SUM(viewed_25_count) AS BIGINT) AS viewed_25_count, CAST(SUM(viewed_50_count) AS BIGINT) AS viewed_50_count,
       CAST(SUM(viewed_75_count) AS BIGINT) AS viewed_75_count, CAST(SUM(viewed_100_count) AS BIGINT) AS viewed_100_count
FROM stored_campaign_days GROUP BY campaign_id
