SELECT city_id, count(*) AS green_features, count(*) FILTER (rules = 2) AS double_tagged,
       sum(listed_area) AS total_green_area, sum(area) AS single_count_area,
       coalesce(100 * sum(area) FILTER (rules = 2) / nullif(sum(area), 0), 0) AS overcount_pct
FROM (
    SELECT city_id, feature_id, count(*) AS rules, sum(green_area) AS listed_area, max(green_area) AS area
    FROM ${prepare_green_spaces}
    GROUP BY ALL
)
GROUP BY ALL
