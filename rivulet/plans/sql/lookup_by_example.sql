WITH probes AS (
  SELECT id, loginfo, create_timestamp,
         CASE WHEN loginfo IS NOT NULL AND loginfo <> '' THEN 'loginfo'
              WHEN create_timestamp IS NOT NULL THEN 'create_timestamp' END AS field
  FROM loginfo_replica
)
SELECT c.id, c.loginfo, c.create_timestamp FROM log_info c
WHERE EXISTS (SELECT 1 FROM probes p WHERE p.id IS NOT NULL AND p.id = c.id)
   OR EXISTS (SELECT 1 FROM probes p WHERE p.id IS NULL AND p.field = 'loginfo' AND p.loginfo = c.loginfo)
   OR EXISTS (SELECT 1 FROM probes p WHERE p.id IS NULL AND p.field = 'create_timestamp'
                                        AND p.create_timestamp = c.create_timestamp)
