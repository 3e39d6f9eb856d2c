-- Efficiency ratios per ad and UTC day, rounded half-up to 6 places in integer arithmetic.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, cost_micros, revenue_micros, quantity, progress_pct, is_video,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ad_id IS NOT NULL
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
),
s AS (
  SELECT ad_id, day,
         CAST(coalesce(sum(cost_micros), 0) AS HUGEINT) AS cost,
         CAST(coalesce(sum(revenue_micros), 0) AS HUGEINT) AS rev,
         CAST(count(*) FILTER (WHERE t = 'PURCHASE') AS HUGEINT) * 1000000 AS purchases,
         CAST(count(*) FILTER (WHERE t = 'LEAD') AS HUGEINT) * 1000000 AS leads
  FROM c GROUP BY ad_id, day
)
SELECT ad_id, day,
       CAST((2 * rev * 1000000 + purchases) // nullif(2 * purchases, 0) AS DECIMAL(38, 0)) * 0.000001 AS average_order_value,
       CAST((2 * rev * 1000000 + cost) // nullif(2 * cost, 0) AS DECIMAL(38, 0)) * 0.000001 AS return_on_ad_spend,
       CAST((2 * cost * 1000000 + purchases) // nullif(2 * purchases, 0) AS DECIMAL(38, 0)) * 0.000001 AS customer_acquisition_cost,
       CAST((2 * cost * 1000000 + leads) // nullif(2 * leads, 0) AS DECIMAL(38, 0)) * 0.000001 AS cost_per_lead
FROM s
