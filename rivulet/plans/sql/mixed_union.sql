SELECT 'click' AS source, seq AS position, name, data, event_time AT TIME ZONE 'UTC' AS event_time,
       NULL::TIMESTAMP AS rule_time, NULL::INTEGER AS value
FROM click_events
UNION ALL
SELECT 'rule', rule_id, NULL, NULL, NULL, rule_time AT TIME ZONE 'UTC', value FROM rule_updates
