SELECT line_no, advertiser_ref AS advertiser_id, advertiser_name
FROM advertiser_list
WHERE line_no > 1
