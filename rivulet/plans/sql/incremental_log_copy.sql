SELECT id, loginfo, create_timestamp FROM loginfo_replica
UNION ALL
SELECT id, loginfo, create_timestamp FROM log_info
WHERE create_timestamp > 1699374727 AND id NOT IN (SELECT id FROM loginfo_replica)
