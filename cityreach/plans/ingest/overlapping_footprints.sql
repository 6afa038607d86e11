WITH prepared AS ${prepare_buildings}, trials AS (
    SELECT struct_pack(city_id := b.city_id, feature_id := b.feature_id, host_id := host.feature_id,
                       building_area := b.building_area, host_area := host.building_area) AS pair,
           shape_no, ring_no, b.bldg_x AS px, b.bldg_y AS py, x, y, x2, y2
    FROM prepared AS host
    JOIN ${feature_segments} USING (city_id, feature_id)
    JOIN prepared AS b ON b.city_id = host.city_id AND b.bldg_y BETWEEN least(y, y2) AND greatest(y, y2)
    WHERE closed AND host.building_area > 0 AND b.feature_id != host.feature_id
), held AS (SELECT unnest(pair) FROM ${held_points})
SELECT *, EXISTS (
    FROM held AS back WHERE back.city_id = held.city_id AND back.feature_id = held.host_id AND back.host_id = held.feature_id
) AS mutual
FROM held
