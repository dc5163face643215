WITH msgs AS (
  SELECT seq, any_value(topic) AS topic,
         CASE WHEN json_valid(any_value(value)) THEN any_value(value) END AS value
  FROM log_changes GROUP BY seq
),
valid AS (
  SELECT seq, value, lower(json_extract_string(value, '$.op')) AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms
  FROM msgs
  WHERE split_part(topic, '.', 2) = 'appdb' AND split_part(topic, '.', 3) = 'test_loginfo_new'
    AND json_type(value) = 'OBJECT'
),
changes AS (
  SELECT seq,
         CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS type,
         ts_ms,
         CASE WHEN json_type(value, '$.before') = 'OBJECT' THEN
           {'id': TRY_CAST(json_extract(value, '$.before.id') AS BIGINT),
            'loginfo': json_extract_string(value, '$.before.loginfo'),
            'create_timestamp': TRY_CAST(json_extract(value, '$.before.create_timestamp') AS BIGINT)} END AS before,
         CASE WHEN json_type(value, '$.after') = 'OBJECT' THEN
           {'id': TRY_CAST(json_extract(value, '$.after.id') AS BIGINT),
            'loginfo': json_extract_string(value, '$.after.loginfo'),
            'create_timestamp': TRY_CAST(json_extract(value, '$.after.create_timestamp') AS BIGINT)} END AS after
  FROM valid WHERE op IN ('r', 'c', 'u', 'd')
),
events AS (
  SELECT after.id AS id, seq, false AS gone, after.loginfo AS loginfo, after.create_timestamp AS create_timestamp
  FROM changes WHERE type IN ('read', 'insert', 'update')
  UNION ALL
  SELECT before.id, seq, true, NULL, NULL FROM changes
  WHERE type = 'delete' OR (type = 'update' AND before.id IS NOT NULL AND before.id <> after.id)
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM events WHERE id IS NOT NULL
)
SELECT id, loginfo, create_timestamp FROM latest WHERE rn = 1 AND NOT gone
