-- Expected production, unchanged.
SELECT * FROM ff_opportunity
