-- The box scores with short stat names.
SELECT * RENAME (receptions AS rec, receiving_yards AS rec_yds, receiving_tds AS rec_td)
FROM player_stats
