WITH stops AS (
    SELECT city_id, transport_mode, stop_x, stop_y, true AS is_mapped FROM ${prepare_stops}
    UNION ALL
    SELECT city_id, transport_mode, stop_x, stop_y, false FROM transport_stops
), checked AS (
    SELECT *, EXISTS (
        FROM stops AS other
        WHERE other.city_id = own.city_id AND other.transport_mode = own.transport_mode
          AND other.is_mapped != own.is_mapped
          AND sqrt((other.stop_x - own.stop_x) ^ 2 + (other.stop_y - own.stop_y) ^ 2) <= 100
    ) AS is_confirmed
    FROM stops AS own
)
SELECT city_id, transport_mode,
       count(*) FILTER (is_mapped) AS mapped_stops,
       count(*) FILTER (is_mapped AND is_confirmed) AS mapped_confirmed,
       count(*) FILTER (NOT is_mapped) AS listed_stops,
       count(*) FILTER (NOT is_mapped AND is_confirmed) AS listed_confirmed,
       100 * count(*) FILTER (is_confirmed) / count(*) AS agreement_pct
FROM checked
GROUP BY ALL
