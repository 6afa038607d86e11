-- The rows of "positions", which the including statement defines, with lon and lat projected to x and y.
WITH cone AS (
    SELECT sqrt(2 / 298.257222101::DOUBLE - 1 / pow(298.257222101, 2)) AS e,
           [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN latitudes] AS m,
           [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2) FOR p IN latitudes] AS t
    FROM (SELECT [radians(44), radians(49), radians(46.5)] AS latitudes)
), constants AS (
    SELECT e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 * m[1] / n / pow(t[1], n) AS c, c * pow(t[3], n) AS r0
    FROM cone
), polar AS (
    SELECT *, e * sin(radians(lat)) AS s,
           c * pow(tan(pi() / 4 - radians(lat) / 2) / pow((1 - s) / (1 + s), e / 2), n) AS r
    FROM positions, constants
)
SELECT *, 700000 + r * sin(n * radians(lon - 3)) AS x, 6600000 + r0 - r * cos(n * radians(lon - 3)) AS y FROM polar
