-- Each vertex (x, y) with the one that it is joined to (x2, y2), or with itself if there is none.
SELECT city_id, feature_id, shape_no, ring_no, x, y,
       coalesce(geom_type IN ('Polygon', 'MultiPolygon'), false) AS closed,
       first(x) OVER ring AS ring_x,
       first(y) OVER ring AS ring_y,
       CASE WHEN closed THEN coalesce(lead(x) OVER ring, ring_x)
            WHEN geom_type = 'LineString' THEN coalesce(lead(x) OVER ring, x) ELSE x END AS x2,
       CASE WHEN closed THEN coalesce(lead(y) OVER ring, ring_y)
            WHEN geom_type = 'LineString' THEN coalesce(lead(y) OVER ring, y) ELSE y END AS y2
FROM ${project_lambert}
JOIN (SELECT DISTINCT city_id, feature_id, geom_type FROM map_features) USING (city_id, feature_id)
WINDOW ring AS (PARTITION BY city_id, feature_id, shape_no, ring_no ORDER BY vertex_no)
