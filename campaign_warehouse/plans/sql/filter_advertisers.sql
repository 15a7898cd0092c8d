SELECT d.*
FROM delivery_rows d
WHERE d.advertiser_ref IN (
  SELECT advertiser_ref FROM advertiser_list WHERE line_no > 1 AND advertiser_ref IS NOT NULL)
