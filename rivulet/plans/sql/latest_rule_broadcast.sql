WITH ev AS (
  SELECT rule_time AS t, 0 AS kind, rule_id AS pos, rule_id, rule_time, value, NULL::BIGINT AS seq,
         NULL::VARCHAR AS name, NULL::INTEGER AS data
  FROM rule_updates
  UNION ALL
  SELECT event_time, 1, seq, NULL, NULL, NULL, seq, name, data FROM click_events
),
slot AS (
  SELECT kind, seq, name, data,
         last_value(rule_id IGNORE NULLS) OVER w AS rid
  FROM ev WINDOW w AS (ORDER BY t, kind, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT s.seq, s.name, s.data, r.rule_id, r.rule_time AT TIME ZONE 'UTC' AS rule_time, r.value
FROM slot s LEFT JOIN rule_updates r ON r.rule_id = s.rid
WHERE s.kind = 1
