-- Receiver scoring by venue, roof and wind, with all subtotals.
WITH situations AS (
    SELECT ppr_points,
        CASE is_home WHEN 1 THEN 'home' WHEN 0 THEN 'away' ELSE 'unknown' END AS place,
        if(is_dome = 1, 'dome', 'other') AS cover,
        CASE WHEN wind < 15 THEN 'calm' WHEN wind >= 15 THEN 'windy' ELSE 'unknown' END AS weather
    FROM ({{scored_receiver_lines}}) JOIN ({{join_schedule_context}}) USING (stat_id)
)
SELECT coalesce(place, 'all') AS venue, coalesce(cover, 'all') AS roof_kind,
    coalesce(weather, 'all') AS wind_band,
    count(*) AS games, avg(ppr_points) AS mean_points, stddev_samp(ppr_points) AS sd_points
FROM situations GROUP BY CUBE (place, cover, weather)
