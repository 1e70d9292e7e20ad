-- The labelled games of identified players' seasons that have at least four.
SELECT * FROM ({{labelled_games}})
QUALIFY count(player_id) OVER (PARTITION BY position, player_id, season) >= 4
