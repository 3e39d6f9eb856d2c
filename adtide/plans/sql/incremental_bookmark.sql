-- Entity rows changed since each account's stored bookmark (no lookback), and the new bookmarks.
WITH r AS (
  SELECT 'campaigns' AS stream, _account_id AS account_id, updated_at FROM campaigns
  UNION ALL SELECT 'ad_sets', _account_id, updated_at FROM ad_sets
  UNION ALL SELECT 'ads', _account_id, updated_at FROM ads
),
st AS (
  SELECT DISTINCT account_id, stream, bookmark FROM sync_state
  WHERE stream IN ('campaigns', 'ad_sets', 'ads')
),
sel AS (
  SELECT r.account_id, r.stream, count(*) AS n, max(r.updated_at) AS latest
  FROM r LEFT JOIN st ON st.account_id = r.account_id AND st.stream = r.stream
  WHERE st.bookmark IS NULL OR r.updated_at IS NULL OR r.updated_at >= st.bookmark
  GROUP BY r.account_id, r.stream
)
SELECT coalesce(sel.account_id, st.account_id) AS account_id,
       coalesce(sel.stream, st.stream) AS stream,
       coalesce(sel.n, 0) AS selected_rows,
       CASE WHEN st.bookmark IS NULL THEN sel.latest
            WHEN sel.latest IS NULL THEN st.bookmark
            ELSE greatest(st.bookmark, sel.latest) END AS new_bookmark
FROM sel FULL OUTER JOIN st ON sel.account_id = st.account_id AND sel.stream = st.stream
