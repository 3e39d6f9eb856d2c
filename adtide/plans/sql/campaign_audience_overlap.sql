-- Users that two campaigns of one account both reached with impressions in 2025.
WITH ad_latest AS (SELECT DISTINCT ON (id) id, ad_set_id FROM ads ORDER BY id, _fetched_at DESC),
set_latest AS (SELECT DISTINCT ON (id) id, campaign_id FROM ad_sets ORDER BY id, _fetched_at DESC),
campaign AS (SELECT DISTINCT ON (id) id, _account_id FROM campaigns ORDER BY id, _fetched_at DESC),
audience AS (
  SELECT DISTINCT c._account_id AS account_id, c.id AS campaign_id, e.user_id
  FROM ad_events e JOIN ad_latest a ON a.id = e.ad_id JOIN set_latest s ON s.id = a.ad_set_id
  JOIN campaign c ON c.id = s.campaign_id
  WHERE upper(trim(e.event_type)) = 'IMPRESSION' AND e.user_id IS NOT NULL
    AND e.ts >= '2025-01-01 00:00:00+00' AND e.ts < '2026-01-01 00:00:00+00'
),
sizes AS (SELECT campaign_id, count(*) AS users FROM audience GROUP BY campaign_id),
pairs AS (
  SELECT a.account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users
  FROM audience a JOIN audience b ON a.account_id = b.account_id AND a.user_id = b.user_id
    AND a.campaign_id < b.campaign_id
  GROUP BY ALL
)
SELECT p.account_id, p.campaign_a, p.campaign_b, a.users AS users_a, b.users AS users_b, p.shared_users,
       round(p.shared_users::DOUBLE / a.users, 6)::DECIMAL(38, 6) AS share_a,
       round(p.shared_users::DOUBLE / b.users, 6)::DECIMAL(38, 6) AS share_b
FROM pairs p JOIN sizes a ON a.campaign_id = p.campaign_a JOIN sizes b ON b.campaign_id = p.campaign_b
