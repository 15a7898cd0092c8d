WITH d AS (
  SELECT DISTINCT campaign_id, CAST(to_timestamp(log_date) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM stored_campaign_days WHERE impression_count > 0)
SELECT campaign_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS active_days,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS gap_days
FROM d GROUP BY campaign_id
