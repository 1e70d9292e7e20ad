-- Receiver lines with the expected production published within a week of them.
SELECT stat_id, opp_id, line.player_id, line.season, line.week, ppr_points,
    expected_receptions, expected_yards, expected_tds, rec_fantasy_points_exp,
    rush_fantasy_points_exp, fantasy_points_exp, max_air_yards, opportunity_share
FROM ({{scored_lines}}) line
LEFT JOIN ff_opportunity estimate
    ON estimate.player_id = line.player_id
    AND estimate.season = line.season AND estimate.week = line.week
    AND abs(epoch_us(estimate.published_at) - epoch_us(line.published_at)) <= 168 * 3600000000
WHERE position = 'WR'
