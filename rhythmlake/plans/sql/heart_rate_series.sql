WITH /*include heart_rate_core*/
SELECT * FROM series
