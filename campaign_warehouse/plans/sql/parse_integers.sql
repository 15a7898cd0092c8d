WITH p AS (
  SELECT source_file, line_no,
         [campaign_ref, order_ref, creative_ref, impressions, clicks, viewed_25, viewed_50, viewed_75, viewed_100] AS raw
  FROM delivery_rows),
v AS (
  SELECT source_file, line_no, raw,
         list_transform(raw, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS val
  FROM p)
SELECT source_file, line_no, val[1] AS campaign_id, val[2] AS order_id, val[3] AS creative_id,
       val[4] AS impression_count, val[5] AS click_count, val[6] AS viewed_25_count, val[7] AS viewed_50_count,
       val[8] AS viewed_75_count, val[9] AS viewed_100_count,
       CAST(list_sum(list_transform(range(1, 10), lambda i: CASE WHEN raw[i] IS NOT NULL AND val[i] IS NULL THEN 1 ELSE 0 END)) AS INTEGER) AS bad_fields
FROM v
