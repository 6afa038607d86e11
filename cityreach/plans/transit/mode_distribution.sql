SELECT city_id, transport_mode, count(*) AS stop_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share_pct
FROM transport_stops
GROUP BY city_id, transport_mode
