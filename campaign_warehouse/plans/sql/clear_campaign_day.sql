-- Campaign facts without the latest stored day (the job's default day).
SELECT * FROM stored_campaign_days
WHERE log_date IS DISTINCT FROM (SELECT max(log_date) FROM stored_campaign_days)
