SELECT building_id, row_number() OVER (PARTITION BY building_id ORDER BY distance, stop_id)::INTEGER AS stop_rank,
       city_id, stop_id, transport_mode, distance
FROM ${stop_distances}
WHERE distance <= 5000
QUALIFY stop_rank <= 3
