SELECT campaign_id, log_date, prev_log_date,
       impression_count - prev_imp AS delta_impressions, click_count - prev_clk AS delta_clicks,
       CASE WHEN prev_imp <> 0 THEN CAST(impression_count - prev_imp AS DOUBLE) / CAST(prev_imp AS DOUBLE) END
         AS pct_change
FROM (
  SELECT campaign_id, log_date, impression_count, click_count,
         lag(log_date) OVER w AS prev_log_date, lag(impression_count) OVER w AS prev_imp,
         lag(click_count) OVER w AS prev_clk
  FROM stored_campaign_days WINDOW w AS (PARTITION BY campaign_id ORDER BY log_date))
