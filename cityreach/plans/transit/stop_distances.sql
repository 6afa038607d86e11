-- Every building with every stop of its city.
SELECT building_id, stop_id, city_id, transport_mode, building_area,
       sqrt((bldg_x - stop_x) * (bldg_x - stop_x) + (bldg_y - stop_y) * (bldg_y - stop_y)) AS distance
FROM buildings JOIN transport_stops USING (city_id)
