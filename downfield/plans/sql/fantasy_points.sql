-- Each line's points.
SELECT stat_id, player_id, season, week, rec, rec_yds, rec_td, ppr_points FROM ({{scored_lines}})
