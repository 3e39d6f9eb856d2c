-- Each page's next-page token, and whether no fetched page of its chain was requested with it.
WITH p AS (
  SELECT account_id, stream, entity_id, page_no, request_token, fetched_at, body,
         json_valid(body) AS body_ok
  FROM api_pages
),
t AS (
  SELECT *,
         CASE WHEN body_ok AND json_type(body) = 'OBJECT' THEN
           CASE WHEN stream IN ('ads_daily_report', 'campaign_daily_report')
                     AND coalesce(json_type(body, '$.next_page'), 'NULL') = 'NULL'
                THEN json_extract(body, '$.continuation_token')
                ELSE json_extract(body, '$.next_page') END
         END AS tok
  FROM p
),
k AS (
  SELECT *,
         CASE WHEN json_type(tok) = 'VARCHAR' THEN nullif(json_extract_string(tok, '$'), '')
              WHEN json_type(tok) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
                   AND CAST(tok AS DOUBLE) <> 0 THEN CAST(tok AS VARCHAR)
         END AS next_token
  FROM t
)
SELECT k.account_id, k.stream, k.entity_id, k.page_no, k.request_token, k.fetched_at, k.body_ok,
       k.next_token,
       k.next_token IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM api_pages q
         WHERE q.account_id = k.account_id AND q.stream = k.stream
           AND q.entity_id IS NOT DISTINCT FROM k.entity_id AND q.request_token = k.next_token
       ) AS dangling
FROM k
