-- Valid events, one row per event id, with the event type trimmed and upper-cased.
SELECT DISTINCT event_id, ts, ad_id, user_id,
       upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
       cost_micros, revenue_micros, quantity, progress_pct, is_video, received_at
FROM ad_events
WHERE ad_id IS NOT NULL
  AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
      ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
