SELECT seq, name, data,
       CASE WHEN event_time >= (SELECT min(rule_time) FROM rule_updates WHERE value = 1) THEN 1 END AS rule_value
FROM click_events
