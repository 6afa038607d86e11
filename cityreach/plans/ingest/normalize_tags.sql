SELECT city_id, feature_id, tag.key AS tag_key, tag.value AS tag_value, origin
FROM (SELECT city_id, feature_id, origin, unnest(map_entries(tags)) AS tag FROM ${tagged_features})
WHERE tag.value IS NOT NULL
