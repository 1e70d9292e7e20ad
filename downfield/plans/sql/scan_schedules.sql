-- The game listings, unchanged.
SELECT * FROM schedules
