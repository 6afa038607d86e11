SELECT building_id, stop_id, city_id, transport_mode, distance FROM ${stop_distances} WHERE distance <= 100
