SELECT seq, name,
       CAST(CASE WHEN data % 2 = 1 THEN data
                 ELSE data + sum(CASE WHEN data % 2 = 1 THEN data ELSE 0 END) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT) AS output
FROM click_events
