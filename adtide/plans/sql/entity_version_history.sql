-- Versions of each ad: runs of equal consecutive fetches, each with its validity interval.
WITH f AS (
  SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id, _fetched_at) = 1
),
v AS (
  SELECT *, (name, created_at, updated_at, start_time, end_time, delivery, ad_set_id, status,
             reject_reason, ad_preview_url, advertiser_name, call_to_action, assets, tagline,
             third_party_tracking, ad_account_id, _account_id) AS vals
  FROM f
),
s AS (
  SELECT *, lag(vals) OVER (PARTITION BY id ORDER BY _fetched_at) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY _fetched_at) AS rn
  FROM v
),
starts AS (SELECT * FROM s WHERE rn = 1 OR vals IS DISTINCT FROM prev)
SELECT * EXCLUDE (_fetched_at, vals, prev, rn),
       _fetched_at AS valid_from,
       lead(_fetched_at) OVER (PARTITION BY id ORDER BY _fetched_at) AS valid_to,
       lead(_fetched_at) OVER (PARTITION BY id ORDER BY _fetched_at) IS NULL AS is_current
FROM starts
