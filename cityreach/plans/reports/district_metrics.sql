WITH results AS ${building_results}, borders AS (
    SELECT district_id, city_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM districts
    WHERE len(outline) >= 3 AND len([1 FOR v IN outline IF isfinite(v.x) AND isfinite(v.y)]) = len(outline)
), trials AS (
    SELECT struct_pack(district_id, building_id) AS pair, 0 AS shape_no, 0 AS ring_no,
           bldg_x AS px, bldg_y AS py, a.x, a.y, b.x AS x2, b.y AS y2
    FROM results JOIN borders USING (city_id)
    WHERE bldg_y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
)
SELECT district_id, districts.city_id, district_name, count(building_id) AS building_count,
       avg(nearest_distance) AS avg_transport_distance,
       100 * count(*) FILTER (nearby_modes > 0) / nullif(count(building_id), 0) AS transit_accessibility_pct,
       100 * count(*) FILTER (nearby_green_area > 0) / nullif(count(building_id), 0) AS green_accessibility_pct,
       avg(year_built) FILTER (year_built > 0) AS avg_building_year
FROM districts
LEFT JOIN (SELECT unnest(pair) FROM ${held_points}) USING (district_id)
LEFT JOIN results USING (building_id)
GROUP BY ALL
