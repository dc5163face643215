WITH train AS (
  SELECT point_id, features[1] AS x, features[2] AS y, label FROM knn_points
  WHERE label IS NOT NULL AND features IS NOT NULL
),
nb AS (
  SELECT q.point_id AS qid, t.label,
         row_number() OVER (PARTITION BY q.point_id
                            ORDER BY (q.x - t.x) * (q.x - t.x) + (q.y - t.y) * (q.y - t.y), t.point_id) AS rn
  FROM train q, train t WHERE q.point_id <> t.point_id
),
votes AS (SELECT qid, label, count(*) AS n FROM nb WHERE rn <= 4 GROUP BY qid, label),
best AS (SELECT qid, label, row_number() OVER (PARTITION BY qid ORDER BY n DESC, label ASC) AS r FROM votes),
loo AS (
  SELECT t.point_id, t.label, b.label AS predicted_label, coalesce(b.label = t.label, false) AS correct
  FROM train t LEFT JOIN best b ON b.qid = t.point_id AND b.r = 1
)
SELECT count(*) AS points, CAST(sum(CASE WHEN correct THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       CAST(sum(CASE WHEN correct THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS accuracy
FROM loo
