SELECT city_id, make_timestamp(epoch_us(edited_at))::DATE AS edit_day, count(*) AS edit_count,
       count(*) FILTER (edit_kind = 'create') AS creates,
       count(*) FILTER (edit_kind = 'modify') AS modifies,
       count(*) FILTER (edit_kind = 'delete') AS deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 3600e6) AS late_edits
FROM (SELECT DISTINCT edit_id, city_id, edit_kind, edited_at, received_at FROM feature_edits)
GROUP BY ALL
