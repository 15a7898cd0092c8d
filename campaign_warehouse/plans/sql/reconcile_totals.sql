WITH c AS (
  SELECT campaign_id, SUM(impression_count) i, SUM(click_count) k, SUM(viewed_25_count) a, SUM(viewed_50_count) b,
         SUM(viewed_75_count) e, SUM(viewed_100_count) f FROM stored_campaign_days GROUP BY campaign_id),
o AS (
  SELECT o.campaign_id, SUM(impression_count) i, SUM(click_count) k, SUM(viewed_25_count) a, SUM(viewed_50_count) b,
         SUM(viewed_75_count) e, SUM(viewed_100_count) f
  FROM stored_order_days x JOIN stored_ad_orders o USING (order_id)
  WHERE o.campaign_id IN (SELECT campaign_id FROM stored_campaigns) GROUP BY o.campaign_id),
r AS (
  SELECT o.campaign_id, SUM(impression_count) i, SUM(click_count) k, SUM(viewed_25_count) a, SUM(viewed_50_count) b,
         SUM(viewed_75_count) e, SUM(viewed_100_count) f
  FROM stored_creative_days x JOIN stored_creatives k USING (creative_id) JOIN stored_ad_orders o ON k.order_id = o.order_id
  WHERE o.campaign_id IN (SELECT campaign_id FROM stored_campaigns) GROUP BY o.campaign_id),
ids AS (SELECT campaign_id FROM c UNION SELECT campaign_id FROM o UNION SELECT campaign_id FROM r)
SELECT ids.campaign_id, c.campaign_id IS NOT NULL AS in_campaigns, o.campaign_id IS NOT NULL AS in_orders,
       r.campaign_id IS NOT NULL AS in_creatives,
       coalesce(c.campaign_id IS NOT NULL AND o.campaign_id IS NOT NULL AND r.campaign_id IS NOT NULL
         AND c.i = o.i AND c.k = o.k AND c.a = o.a AND c.b = o.b AND c.e = o.e AND c.f = o.f
         AND o.i = r.i AND o.k = r.k AND o.a = r.a AND o.b = r.b AND o.e = r.e AND o.f = r.f, false) AS agree
FROM ids LEFT JOIN c USING (campaign_id) LEFT JOIN o USING (campaign_id) LEFT JOIN r USING (campaign_id)
