WITH before AS (
    FROM (SELECT city_id, COLUMNS(* EXCLUDE (city_id, place_name))::DOUBLE FROM ${analyze_all_cities})
    UNPIVOT INCLUDE NULLS (old_value FOR metric IN (COLUMNS(* EXCLUDE city_id)))
), merged AS MATERIALIZED ${merged_features},
after AS (
    FROM (
        WITH map_features AS (FROM merged)
        SELECT city_id, COLUMNS(* EXCLUDE (city_id, place_name))::DOUBLE FROM ${analyze_all_cities}
    )
    UNPIVOT INCLUDE NULLS (new_value FOR metric IN (COLUMNS(* EXCLUDE city_id)))
)
SELECT city_id, metric,
       CASE WHEN before.metric IS NULL THEN 'added'
            WHEN after.metric IS NULL THEN 'withdrawn'
            WHEN city_id IN (SELECT city_id FROM ${feature_versions} WHERE edit_id IS NOT NULL) THEN 'rewritten'
            ELSE 'untouched' END AS action,
       old_value, new_value
FROM before FULL JOIN after USING (city_id, metric)
