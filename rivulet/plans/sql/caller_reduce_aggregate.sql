SELECT name, CAST(10 * sum(CAST(data AS BIGINT)) - 9 * arg_min(CAST(data AS BIGINT), seq) AS BIGINT) AS reduced,
       2 * arg_max(CAST(data AS BIGINT), seq) AS aggregated
FROM click_events GROUP BY name
