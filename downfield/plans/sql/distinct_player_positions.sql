-- The register's pairs of player and position.
SELECT DISTINCT gsis_id, pos AS position FROM players
