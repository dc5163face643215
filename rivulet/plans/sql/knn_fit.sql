SELECT point_id, features, label FROM knn_points WHERE label IS NOT NULL AND features IS NOT NULL
