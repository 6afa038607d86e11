SELECT city_id, feature_id,
       count(*)::INTEGER AS year_tags,
       arg_min(tag_key, trust) FILTER (year IS NOT NULL) AS source_tag,
       arg_min(year, trust) FILTER (year IS NOT NULL) AS year_built,
       count(DISTINCT year) > 1 AS conflicting
FROM ${tag_years}
GROUP BY ALL
