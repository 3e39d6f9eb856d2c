-- Conversion counts and products sold per ad and UTC day.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, cost_micros, revenue_micros, quantity, progress_pct, is_video,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ad_id IS NOT NULL
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
)
SELECT ad_id, day,
       count(*) FILTER (WHERE t = 'LEAD') AS leads,
       count(*) FILTER (WHERE t = 'SIGN_UP') AS sign_ups,
       count(*) FILTER (WHERE t = 'PURCHASE') AS purchases,
       count(*) FILTER (WHERE t = 'PAGE_VIEW') AS page_views,
       count(*) FILTER (WHERE t = 'ADD_TO_CART') AS add_to_cart,
       count(*) FILTER (WHERE t = 'START_CHECKOUT') AS start_checkout,
       CAST(coalesce(sum(quantity) FILTER (WHERE t = 'PURCHASE'), 0) AS BIGINT) AS products
FROM c GROUP BY ad_id, day
