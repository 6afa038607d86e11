-- Each feature with every layer rule that its tags meet.
SELECT city_id, feature_id, rule, layer, tag_value
FROM ${normalize_tags}
JOIN (VALUES ('building', 'building', 'building', NULL),
             ('stop', 'bus', 'highway', ['bus_stop']),
             ('stop', 'train', 'railway', ['station']),
             ('stop', 'tram', 'railway', ['tram_stop']),
             ('stop', 'subway', 'railway', ['subway_entrance']),
             ('green', 'landuse', 'landuse', ['park', 'forest', 'recreation_ground', 'meadow']),
             ('green', 'leisure', 'leisure', ['park', 'garden'])) AS rules (layer, rule, tag_key, accepted) USING (tag_key)
WHERE accepted IS NULL OR list_contains(accepted, tag_value)
