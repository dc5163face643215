WITH train AS (
  SELECT point_id, features[1] AS x, features[2] AS y, label FROM knn_points
  WHERE label IS NOT NULL AND features IS NOT NULL
),
q AS (SELECT point_id, features[1] AS x, features[2] AS y FROM knn_points WHERE label IS NULL AND features IS NOT NULL),
nb AS (
  SELECT q.point_id AS qid, t.label,
         row_number() OVER (PARTITION BY q.point_id
                            ORDER BY (q.x - t.x) * (q.x - t.x) + (q.y - t.y) * (q.y - t.y), t.point_id) AS rn
  FROM q, train t
),
votes AS (SELECT qid, label, count(*) AS n FROM nb WHERE rn <= 4 GROUP BY qid, label),
best AS (SELECT qid, label, row_number() OVER (PARTITION BY qid ORDER BY n DESC, label ASC) AS r FROM votes)
SELECT qid AS point_id, label AS predicted_label FROM best WHERE r = 1
