WITH listed AS (
  SELECT *, trim(day_text) AS s,
         list_transform([campaign_ref, order_ref, creative_ref, impressions, clicks, viewed_25, viewed_50, viewed_75, viewed_100],
                        lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS val
  FROM delivery_rows
  WHERE source_file IN (SELECT file_name FROM report_files WHERE file_name LIKE '%.csv' AND regexp_matches(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
    AND advertiser_ref IN (SELECT advertiser_ref FROM advertiser_list WHERE line_no > 1 AND advertiser_ref IS NOT NULL)),
valid AS (
  SELECT advertiser_ref, val,
         CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s AS DATE)
              WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_cast(s AS TIMESTAMP) AS DATE)
              WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_cast(printf('%s-%02d-%02d', split_part(s, '/', 3), CAST(split_part(s, '/', 1) AS INT), CAST(split_part(s, '/', 2) AS INT)) AS DATE)
         END AS day
  FROM listed
  WHERE NOT list_contains(list_transform(val, lambda x: x IS NULL), true)),
seen AS (
  SELECT DISTINCT advertiser_ref, day, val[1] AS campaign, val[2] AS ad_order, val[3] AS creative FROM valid WHERE day IS NOT NULL),
calendar AS (
  SELECT advertiser_ref, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen GROUP BY advertiser_ref),
spans AS (SELECT unnest([1, 7, 28]) AS span_days)
SELECT c.advertiser_ref, c.day, span_days, count(DISTINCT campaign) AS campaigns, count(DISTINCT ad_order) AS orders,
       count(DISTINCT creative) AS creatives
FROM calendar c CROSS JOIN spans
LEFT JOIN seen ON seen.advertiser_ref = c.advertiser_ref AND seen.day <= c.day AND seen.day > c.day - span_days
GROUP BY ALL
