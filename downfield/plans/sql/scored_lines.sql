-- Every box-score line with short stat names, points and activity totals.
SELECT *,
    receptions AS rec,
    receiving_yards AS rec_yds,
    receiving_tds AS rec_td,
    receptions + 1e-1 * receiving_yards + 6 * receiving_tds AS ppr_points,
    coalesce(targets, 0) + coalesce(receptions, 0) + coalesce(carries, 0) AS offense_total,
    coalesce(kickoff_return_yards, 0) + coalesce(kickoff_return_tds, 0)
        + coalesce(punt_return_yards, 0) + coalesce(punt_return_tds, 0)
        + coalesce(lateral_return_yards, 0) + coalesce(lateral_return_tds, 0) AS return_total
FROM player_stats
