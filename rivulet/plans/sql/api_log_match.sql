WITH docs AS (
  SELECT doc_id,
         json_exists(body, '$.createBy') AS has_create_by,
         CASE WHEN json_type(body, '$.createBy') = 'VARCHAR' THEN json_extract_string(body, '$.createBy') END AS create_by,
         CASE WHEN json_type(body, '$.createTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.createTime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(json_extract_string(body, '$.createTime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS create_time,
         CASE WHEN json_type(body, '$.remoteIp') = 'VARCHAR' THEN json_extract_string(body, '$.remoteIp') END AS remote_ip,
         CASE WHEN json_type(body, '$.userAgent') = 'VARCHAR' THEN json_extract_string(body, '$.userAgent') END AS user_agent,
         CASE WHEN json_type(body, '$.tenantId') = 'VARCHAR' THEN json_extract_string(body, '$.tenantId') END AS tenant_id,
         CASE WHEN json_type(body, '$.method') = 'VARCHAR' THEN json_extract_string(body, '$.method') END AS method,
         CASE WHEN json_type(body, '$.uri') = 'VARCHAR' THEN json_extract_string(body, '$.uri') END AS uri,
         CASE WHEN json_type(body, '$.status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.status') AS INTEGER) END AS status,
         CASE WHEN json_type(body, '$.costMs') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.costMs') AS BIGINT) END AS cost_ms
  FROM api_log_docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT doc_id, create_by, create_time FROM docs WHERE has_create_by AND create_time > TIMESTAMP '2025-03-04 00:00:00'
