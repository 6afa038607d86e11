-- Every year tag with its place in the order of trust and the year that it gives.
SELECT *, CASE WHEN candidate BETWEEN 1000 AND 2025 THEN candidate END AS year
FROM (
    SELECT *,
           list_position(['start_date', 'year_built', 'year', 'construction:date', 'built'], tag_key) AS trust,
           try_cast(coalesce(
               nullif(regexp_extract(tag_value, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1), ''),
               regexp_extract(tag_value, '(?:^|[^\pL\pN_])(1[0-9]{3}|20[0-9]{2})(?:$|[^\pL\pN_])', 1)
           ) AS INTEGER) AS candidate
    FROM ${normalize_tags}
)
WHERE trust > 0
