-- One daily report request per listed ad and campaign.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT 'AD' AS entity_type, id AS entity_id, 'AD' AS entity_ids_type, _account_id AS account_id,
       '2025-01-01T00:00:00Z' AS report_start, '2025-12-31T00:00:00Z' AS report_end, 'DAY' AS granularity,
       ['CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'REACH', 'VIDEO_VIEWS', 'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE', 'PAGE_VIEWS', 'ADD_TO_CART', 'COMPLETES', 'AVERAGE_ORDER_VALUE', 'RETURN_ON_AD_SPEND', 'CUSTOMER_ACQUISITION_COST', 'COST_PER_LEAD', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS'] AS fields
FROM ad
UNION ALL
SELECT 'CAMPAIGN', id, 'CAMPAIGN', _account_id, '2025-01-01T00:00:00Z', '2025-12-31T00:00:00Z', 'DAY',
       ['CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'REACH', 'VIDEO_VIEWS', 'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE', 'PAGE_VIEWS', 'ADD_TO_CART', 'COMPLETES', 'AVERAGE_ORDER_VALUE', 'RETURN_ON_AD_SPEND', 'CUSTOMER_ACQUISITION_COST', 'COST_PER_LEAD', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS']
FROM camp
