SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS status,
       s.loginfo AS source_loginfo, s.create_timestamp AS source_create_timestamp,
       r.loginfo AS replica_loginfo, r.create_timestamp AS replica_create_timestamp
FROM log_info s FULL JOIN loginfo_replica r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL OR s.loginfo IS DISTINCT FROM r.loginfo
   OR s.create_timestamp IS DISTINCT FROM r.create_timestamp
