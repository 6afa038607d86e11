-- Each feature once, with its copies, its tags from the map or the text, and the status of its geometry.
WITH once AS (
    SELECT *, count(*) OVER feature AS copies, flatten(flatten(geometry)) AS vertices
    FROM map_features
    WINDOW feature AS (PARTITION BY city_id, feature_id)
    QUALIFY row_number() OVER feature = 1
), grammar AS (
    SELECT '(?s)\s*(' || quoted || ')\s*:\s*(' || quoted || '|null)\s*' AS entry
    FROM (SELECT $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'$$ AS quoted)
), tokens AS (
    SELECT city_id, feature_id,
           unnest(regexp_extract_all(tags_text, entry, 1)) AS key,
           unnest(regexp_extract_all(tags_text, entry, 2)) AS value,
           generate_subscripts(regexp_extract_all(tags_text, entry), 1) AS position
    FROM once, grammar
    WHERE tags IS NULL AND regexp_full_match(tags_text, '\s*\{' || entry || '(,' || entry || ')*\}\s*')
), decoded AS (
    SELECT city_id, feature_id, position,
           list_transform([key, value], lambda token: CASE WHEN token != 'null' THEN json_extract_string(
               '"' || coalesce(array_to_string(list_transform(regexp_extract_all(token[2:-2], '(?s)\\.|.'),
                   lambda piece: CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END), ''), '') || '"',
               '$') END) AS pair
    FROM tokens
), parsed AS (
    SELECT city_id, feature_id, map(list(key), list(value)) AS tags
    FROM (SELECT city_id, feature_id, pair[1] AS key, last(pair[2] ORDER BY position) AS value FROM decoded GROUP BY ALL)
    GROUP BY ALL
)
SELECT city_id, feature_id, version, copies, geom_type, geometry,
       coalesce(once.tags, parsed.tags) AS tags,
       CASE WHEN once.tags IS NULL THEN 'text' ELSE 'map' END AS origin,
       CASE WHEN geometry IS NULL THEN 'missing'
            WHEN len(geometry) = 0
              OR len([1 FOR shape IN geometry IF coalesce(len(shape), 0) = 0]) > 0
              OR len([1 FOR ring IN flatten(geometry) IF coalesce(len(ring), 0) = 0]) > 0 THEN 'empty'
            WHEN len([1 FOR v IN vertices IF abs(v.lon) <= 180 AND abs(v.lat) < 90]) < len(vertices) THEN 'bad_vertex'
            ELSE 'usable' END AS status
FROM once LEFT JOIN parsed USING (city_id, feature_id)
