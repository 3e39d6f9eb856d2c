-- Conversions credited to the same user's latest impression or click on the same ad set at
-- or before them (ties in time to the larger event id), when within the type's window.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, ts, epoch_us(ts) AS us,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND ad_id IN (SELECT id FROM ads) AND user_id IS NOT NULL
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
),
ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
e AS (SELECT c.*, aset.id AS ad_set_id FROM c JOIN ad ON c.ad_id = ad.id JOIN aset ON ad.ad_set_id = aset.id),
win AS (
  SELECT id AS ad_set_id, ce.tracking_event_type AS event_type, max(ce.window_duration_ms) AS window_ms
  FROM (SELECT id, unnest(promotion.conversion_events) AS ce FROM aset)
  WHERE ce.tracking_event_type IS NOT NULL AND ce.window_duration_ms > 0
  GROUP BY ALL
),
touch AS (
  SELECT ad_set_id, user_id, us, arg_max(event_id, event_id) AS touch_id,
         arg_max(t, event_id) AS touch_type, arg_max(ad_id, event_id) AS touch_ad
  FROM e WHERE t IN ('IMPRESSION', 'CLICK')
  GROUP BY ad_set_id, user_id, us
),
conv AS (
  SELECT e.*, win.window_ms FROM e JOIN win ON e.ad_set_id = win.ad_set_id AND e.t = win.event_type
)
SELECT conv.event_id AS conversion_event_id, conv.t AS conversion_type, conv.ts AS conversion_ts,
       conv.user_id, conv.ad_set_id, conv.ad_id AS conversion_ad_id,
       touch.touch_id AS touch_event_id, touch.touch_type, touch.touch_ad AS touch_ad_id,
       make_timestamp(touch.us) AS touch_ts, (conv.us - touch.us) // 1000 AS lag_ms, conv.window_ms
FROM conv ASOF JOIN touch
  ON conv.ad_set_id = touch.ad_set_id AND conv.user_id = touch.user_id AND conv.us >= touch.us
WHERE conv.us - touch.us <= conv.window_ms * 1000
