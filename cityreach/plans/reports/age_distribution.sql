WITH kept AS (FROM ${building_periods} SEMI JOIN ${transport_access} USING (building_id, city_id))
SELECT city_id, age_period, count(*) AS count,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY city_id))::FLOAT AS percentage,
       row_number() OVER (PARTITION BY city_id ORDER BY age_period)::INTEGER AS sort_order
FROM kept
WHERE city_id IN (SELECT city_id FROM kept WHERE NOT isnan(year_built))
GROUP BY city_id, age_period
