-- The 30 days from the example run date on.
SELECT DATE '2025-10-23' + range::INTEGER AS date FROM range(30)
