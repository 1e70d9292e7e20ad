-- The injury reports of two seasons, unchanged.
SELECT * FROM injuries WHERE season IN (2023, 2021)
