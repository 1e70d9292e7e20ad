-- The newest scored line of each identified receiver and week.
SELECT *, 10 * rec + rec_yds + 60 * rec_td AS tenths
FROM ({{scored_receiver_lines}}) WHERE player_id IS NOT NULL
QUALIFY stat_id = max(stat_id) OVER (PARTITION BY player_id, season, week)
