WITH metrics AS ${city_metrics}, ages AS ${age_distribution}
SELECT city_id, path, value FROM metrics UNPIVOT INCLUDE NULLS (value FOR path IN (COLUMNS(* EXCLUDE city_id)))
UNION ALL
SELECT city_id, 'transport_mode_distribution.' || transport_mode, stop_count
FROM ${mode_distribution} SEMI JOIN metrics USING (city_id)
UNION ALL
SELECT city_id, 'building_age_distribution.' || age_period || '.count', count FROM ages
UNION ALL
SELECT city_id, 'building_age_distribution.' || age_period || '.percentage', percentage FROM ages
