-- The player register, unchanged.
SELECT * FROM players
