-- All 22 metrics per listed ad and UTC day of 2025, in the delivered report shape.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, cost_micros, revenue_micros, quantity, progress_pct, is_video,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND ad_id IN (SELECT id FROM ads)
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
),
m AS (
  SELECT ad_id AS entity_id, day,
    count(*) FILTER (WHERE t = 'CLICK') AS clicks,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 25) AS first_quartiles,
    count(*) FILTER (WHERE t = 'IMPRESSION') AS impressions,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 50) AS midpoints,
    CAST(coalesce(sum(cost_micros), 0) AS HUGEINT) AS cost,
    count(DISTINCT user_id) FILTER (WHERE t = 'IMPRESSION') AS reach,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct IS NOT NULL AND is_video) AS video_views,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 75) AS third_quartiles,
    count(*) FILTER (WHERE t = 'LEAD') AS leads,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct IS NOT NULL) AS starts,
    count(*) FILTER (WHERE t = 'PURCHASE') AS purchases,
    CAST(coalesce(sum(revenue_micros), 0) AS HUGEINT) AS rev,
    count(*) FILTER (WHERE t = 'PAGE_VIEW') AS page_views,
    count(*) FILTER (WHERE t = 'ADD_TO_CART') AS add_to_cart,
    count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 100) AS completes,
    count(*) FILTER (WHERE t = 'START_CHECKOUT') AS start_checkout,
    count(*) FILTER (WHERE t = 'SIGN_UP') AS sign_ups,
    coalesce(sum(quantity) FILTER (WHERE t = 'PURCHASE'), 0) AS products
  FROM c GROUP BY ad_id, day
),
r AS (SELECT *, CAST(purchases AS HUGEINT) * 1000000 AS p6, CAST(leads AS HUGEINT) * 1000000 AS l6 FROM m),
ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT 'AD' AS entity_type, r.entity_id, ad.name AS entity_name, ad.status AS entity_status,
  CAST(r.day AS TIMESTAMP) AS start_time, CAST(r.day AS TIMESTAMP) + INTERVAL 1 DAY AS end_time,
  [{'field_type': 'CLICKS', 'field_value': CAST(clicks AS DECIMAL(38, 18))},
   {'field_type': 'FIRST_QUARTILES', 'field_value': CAST(first_quartiles AS DECIMAL(38, 18))},
   {'field_type': 'IMPRESSIONS', 'field_value': CAST(impressions AS DECIMAL(38, 18))},
   {'field_type': 'MIDPOINTS', 'field_value': CAST(midpoints AS DECIMAL(38, 18))},
   {'field_type': 'SPEND', 'field_value': CAST(CAST(cost AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'REACH', 'field_value': CAST(reach AS DECIMAL(38, 18))},
   {'field_type': 'VIDEO_VIEWS', 'field_value': CAST(video_views AS DECIMAL(38, 18))},
   {'field_type': 'THIRD_QUARTILES', 'field_value': CAST(third_quartiles AS DECIMAL(38, 18))},
   {'field_type': 'LEADS', 'field_value': CAST(leads AS DECIMAL(38, 18))},
   {'field_type': 'STARTS', 'field_value': CAST(starts AS DECIMAL(38, 18))},
   {'field_type': 'PURCHASES', 'field_value': CAST(purchases AS DECIMAL(38, 18))},
   {'field_type': 'REVENUE', 'field_value': CAST(CAST(rev AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'PAGE_VIEWS', 'field_value': CAST(page_views AS DECIMAL(38, 18))},
   {'field_type': 'ADD_TO_CART', 'field_value': CAST(add_to_cart AS DECIMAL(38, 18))},
   {'field_type': 'COMPLETES', 'field_value': CAST(completes AS DECIMAL(38, 18))},
   {'field_type': 'AVERAGE_ORDER_VALUE', 'field_value': CAST(CAST((2 * rev * 1000000 + p6) // nullif(2 * p6, 0) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'RETURN_ON_AD_SPEND', 'field_value': CAST(CAST((2 * rev * 1000000 + cost) // nullif(2 * cost, 0) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'CUSTOMER_ACQUISITION_COST', 'field_value': CAST(CAST((2 * cost * 1000000 + p6) // nullif(2 * p6, 0) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'COST_PER_LEAD', 'field_value': CAST(CAST((2 * cost * 1000000 + l6) // nullif(2 * l6, 0) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 18))},
   {'field_type': 'START_CHECKOUT', 'field_value': CAST(start_checkout AS DECIMAL(38, 18))},
   {'field_type': 'SIGN_UPS', 'field_value': CAST(sign_ups AS DECIMAL(38, 18))},
   {'field_type': 'PRODUCTS', 'field_value': CAST(products AS DECIMAL(38, 18))}] AS stats
FROM r JOIN ad ON ad.id = r.entity_id
