SELECT landed.entity, date_trunc('hour', landed.landed_at) AS hour_start, count(*) AS files,
    count(*) FILTER (landed.route = 'unreadable') AS unreadable,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND len(undeclared) > 0) AS with_rescued,
    count(*) FILTER (reason IS NULL AND len(missing) > 0) AS with_missing,
    count(*) FILTER (reason IS NULL AND landed.landed_at > emitted_at + INTERVAL 1 HOUR) AS late
FROM {{ routed_files }} AS landed LEFT JOIN {{ checked_events }} USING (arrival_id)
WHERE landed.route IN ('event', 'unreadable')
GROUP BY ALL
