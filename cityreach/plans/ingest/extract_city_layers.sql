SELECT city_id, feature_id AS source_id, rule, layer, tag_value FROM ${feature_rules}
UNION ALL
SELECT city_id, edge_id, 'street', 'street', highway FROM street_edges
