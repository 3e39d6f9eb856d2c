-- Each current ad set's targeting as one row per dimension and distinct value.
WITH a AS (
  SELECT id, targets AS t FROM ad_sets
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1
),
v AS (
  SELECT id, 'gender' AS dimension, unnest(t.genders) AS value FROM a
  UNION ALL SELECT id, 'platform', unnest(t.platforms) FROM a
  UNION ALL SELECT id, 'genre', unnest(t.genre_ids) FROM a
  UNION ALL SELECT id, 'interest', unnest(t.interest_ids) FROM a
  UNION ALL SELECT id, 'artist', unnest(t.artist_ids) FROM a
  UNION ALL SELECT id, 'podcast_topic', unnest(t.podcast_episode_topic_ids) FROM a
  UNION ALL SELECT id, 'playlist', unnest(t.playlist_ids) FROM a
  UNION ALL SELECT id, 'placement', unnest(t.placements) FROM a
  UNION ALL SELECT id, 'language', t.language FROM a
  UNION ALL
  SELECT id, 'age_range', coalesce(CAST(r.min AS VARCHAR), '') || '-' || coalesce(CAST(r.max AS VARCHAR), '')
  FROM (SELECT id, unnest(t.age_ranges) AS r FROM a) WHERE r IS NOT NULL
  UNION ALL
  SELECT id, 'country', json_extract_string(t.geo_targets, '$.countries') FROM a
  WHERE json_type(t.geo_targets, '$.countries') = 'VARCHAR'
  UNION ALL
  SELECT id, 'country', unnest(json_extract_string(t.geo_targets, '$.countries[*]')) FROM a
  WHERE json_type(t.geo_targets, '$.countries') = 'ARRAY'
)
SELECT DISTINCT id AS ad_set_id, dimension, value FROM v WHERE value IS NOT NULL
