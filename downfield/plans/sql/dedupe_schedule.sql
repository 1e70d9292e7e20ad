-- What the first listing of each game says.
SELECT game_id, home_team, away_team, spread_line, total_line, roof, surface, temp, wind
FROM ({{first_listings}})
