-- Entities fetched more than once per stream: fetches, distinct versions, first and last
-- fetch, and the columns (sorted) that took more than one value.
SELECT 'campaigns' AS stream, id, count(DISTINCT _fetched_at) AS fetches,
       count(DISTINCT (name, created_at, updated_at, purchase_order, status, objective, delivery_goal_group, _account_id)) AS versions,
       min(_fetched_at) AS first_fetched_at, max(_fetched_at) AS last_fetched_at,
       list_filter([
        CASE WHEN count(DISTINCT (_account_id,)) > 1 THEN '_account_id' END,
        CASE WHEN count(DISTINCT (created_at,)) > 1 THEN 'created_at' END,
        CASE WHEN count(DISTINCT (delivery_goal_group,)) > 1 THEN 'delivery_goal_group' END,
        CASE WHEN count(DISTINCT (name,)) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT (objective,)) > 1 THEN 'objective' END,
        CASE WHEN count(DISTINCT (purchase_order,)) > 1 THEN 'purchase_order' END,
        CASE WHEN count(DISTINCT (status,)) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT (updated_at,)) > 1 THEN 'updated_at' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM campaigns GROUP BY id HAVING count(DISTINCT _fetched_at) >= 2
UNION ALL
SELECT 'ad_sets' AS stream, id, count(DISTINCT _fetched_at) AS fetches,
       count(DISTINCT (name, campaign_id, start_time, end_time, created_at, updated_at, delivery, status, category, cost_model, asset_format, bid_strategy, bid_micro_amount, pacing, frequency_caps, budget, promotion, targets, _account_id)) AS versions,
       min(_fetched_at) AS first_fetched_at, max(_fetched_at) AS last_fetched_at,
       list_filter([
        CASE WHEN count(DISTINCT (_account_id,)) > 1 THEN '_account_id' END,
        CASE WHEN count(DISTINCT (asset_format,)) > 1 THEN 'asset_format' END,
        CASE WHEN count(DISTINCT (bid_micro_amount,)) > 1 THEN 'bid_micro_amount' END,
        CASE WHEN count(DISTINCT (bid_strategy,)) > 1 THEN 'bid_strategy' END,
        CASE WHEN count(DISTINCT (budget,)) > 1 THEN 'budget' END,
        CASE WHEN count(DISTINCT (campaign_id,)) > 1 THEN 'campaign_id' END,
        CASE WHEN count(DISTINCT (category,)) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT (cost_model,)) > 1 THEN 'cost_model' END,
        CASE WHEN count(DISTINCT (created_at,)) > 1 THEN 'created_at' END,
        CASE WHEN count(DISTINCT (delivery,)) > 1 THEN 'delivery' END,
        CASE WHEN count(DISTINCT (end_time,)) > 1 THEN 'end_time' END,
        CASE WHEN count(DISTINCT (frequency_caps,)) > 1 THEN 'frequency_caps' END,
        CASE WHEN count(DISTINCT (name,)) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT (pacing,)) > 1 THEN 'pacing' END,
        CASE WHEN count(DISTINCT (promotion,)) > 1 THEN 'promotion' END,
        CASE WHEN count(DISTINCT (start_time,)) > 1 THEN 'start_time' END,
        CASE WHEN count(DISTINCT (status,)) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT (targets,)) > 1 THEN 'targets' END,
        CASE WHEN count(DISTINCT (updated_at,)) > 1 THEN 'updated_at' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM ad_sets GROUP BY id HAVING count(DISTINCT _fetched_at) >= 2
UNION ALL
SELECT 'ads' AS stream, id, count(DISTINCT _fetched_at) AS fetches,
       count(DISTINCT (name, created_at, updated_at, start_time, end_time, delivery, ad_set_id, status, reject_reason, ad_preview_url, advertiser_name, call_to_action, assets, tagline, third_party_tracking, ad_account_id, _account_id)) AS versions,
       min(_fetched_at) AS first_fetched_at, max(_fetched_at) AS last_fetched_at,
       list_filter([
        CASE WHEN count(DISTINCT (_account_id,)) > 1 THEN '_account_id' END,
        CASE WHEN count(DISTINCT (ad_account_id,)) > 1 THEN 'ad_account_id' END,
        CASE WHEN count(DISTINCT (ad_preview_url,)) > 1 THEN 'ad_preview_url' END,
        CASE WHEN count(DISTINCT (ad_set_id,)) > 1 THEN 'ad_set_id' END,
        CASE WHEN count(DISTINCT (advertiser_name,)) > 1 THEN 'advertiser_name' END,
        CASE WHEN count(DISTINCT (assets,)) > 1 THEN 'assets' END,
        CASE WHEN count(DISTINCT (call_to_action,)) > 1 THEN 'call_to_action' END,
        CASE WHEN count(DISTINCT (created_at,)) > 1 THEN 'created_at' END,
        CASE WHEN count(DISTINCT (delivery,)) > 1 THEN 'delivery' END,
        CASE WHEN count(DISTINCT (end_time,)) > 1 THEN 'end_time' END,
        CASE WHEN count(DISTINCT (name,)) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT (reject_reason,)) > 1 THEN 'reject_reason' END,
        CASE WHEN count(DISTINCT (start_time,)) > 1 THEN 'start_time' END,
        CASE WHEN count(DISTINCT (status,)) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT (tagline,)) > 1 THEN 'tagline' END,
        CASE WHEN count(DISTINCT (third_party_tracking,)) > 1 THEN 'third_party_tracking' END,
        CASE WHEN count(DISTINCT (updated_at,)) > 1 THEN 'updated_at' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM ads GROUP BY id HAVING count(DISTINCT _fetched_at) >= 2
