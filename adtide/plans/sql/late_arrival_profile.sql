-- Per UTC day of ts: events, arrivals later than one hour, their share, the longest delay.
WITH e AS (SELECT DISTINCT event_id, ts, received_at FROM ad_events),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
             epoch_us(received_at) - epoch_us(ts) AS delay FROM e)
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 3600000000) AS late_events,
       CAST((2 * CAST(count(*) FILTER (WHERE delay > 3600000000) AS HUGEINT) * 1000000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.000001 AS late_share,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
