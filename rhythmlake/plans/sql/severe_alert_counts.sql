WITH /*include severe_counts_core*/
SELECT * FROM severe
