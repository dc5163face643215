SELECT DISTINCT CASE WHEN json_type(body, '$.createBy') = 'VARCHAR' THEN json_extract_string(body, '$.createBy') END AS create_by FROM api_log_docs
