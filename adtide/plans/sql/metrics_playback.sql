-- Playback progress counts of impressions per ad and UTC day.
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
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct IS NOT NULL) AS starts,
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 25) AS first_quartiles,
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 50) AS midpoints,
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 75) AS third_quartiles,
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct >= 100) AS completes,
       count(*) FILTER (WHERE t = 'IMPRESSION' AND progress_pct IS NOT NULL AND is_video) AS video_views
FROM c GROUP BY ad_id, day
