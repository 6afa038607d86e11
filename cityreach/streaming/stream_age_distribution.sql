SELECT city_id, age_period, count(*) AS building_count, sum(building_area) AS footprint_area,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS percentage,
       (min(year_built) FILTER (age_period != 'Unknown'))::INTEGER AS oldest_year,
       (max(year_built) FILTER (age_period != 'Unknown'))::INTEGER AS newest_year
FROM ${building_periods}
GROUP BY city_id, age_period
