SELECT advertiser_ref AS advertiser_id, arg_max(advertiser_name, line_no) AS advertiser_name
FROM advertiser_list
WHERE line_no > 1 AND advertiser_ref IS NOT NULL
GROUP BY advertiser_ref
