-- Users shown an ad set's ads more often than one of its caps allows, per calendar window:
-- DAY windows count days from 1970-01-01, WEEK windows start on Monday, MONTH windows on the 1st.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND ad_id IN (SELECT id FROM ads)
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
),
ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
imp AS (
  SELECT aset.id AS ad_set_id, c.user_id, c.day
  FROM c JOIN ad ON c.ad_id = ad.id JOIN aset ON ad.ad_set_id = aset.id
  WHERE c.t = 'IMPRESSION' AND c.user_id IS NOT NULL
),
caps AS (
  SELECT DISTINCT id AS ad_set_id, cap.frequency_unit AS frequency_unit,
         cap.frequency_period AS frequency_period, cap.max_impressions AS max_impressions
  FROM (SELECT id, unnest(frequency_caps) AS cap FROM aset)
  WHERE cap.frequency_unit IN ('DAY', 'WEEK', 'MONTH') AND cap.max_impressions IS NOT NULL
),
w AS (
  SELECT imp.ad_set_id, imp.user_id, caps.frequency_unit, caps.frequency_period,
         caps.max_impressions, greatest(coalesce(caps.frequency_period, 1), 1) AS p,
         imp.day - DATE '1970-01-01' AS d,
         (year(imp.day) - 1970) * 12 + month(imp.day) - 1 AS months
  FROM imp JOIN caps ON imp.ad_set_id = caps.ad_set_id
),
ws AS (
  SELECT *,
         CASE frequency_unit
           WHEN 'DAY' THEN DATE '1970-01-01' + CAST(floor(d / p) * p AS INTEGER)
           WHEN 'WEEK' THEN DATE '1970-01-01' + CAST(floor((d - 4) / (7 * p)) * 7 * p + 4 AS INTEGER)
           ELSE make_date(CAST(1970 + floor(floor(months / p) * p / 12) AS BIGINT),
                          CAST(floor(months / p) * p % 12 + 1 AS BIGINT), 1)
         END AS window_start
  FROM w
)
SELECT ad_set_id, user_id, frequency_unit, frequency_period, max_impressions, window_start,
       count(*) AS impressions
FROM ws
GROUP BY ad_set_id, user_id, frequency_unit, frequency_period, max_impressions, window_start
HAVING count(*) > max_impressions
