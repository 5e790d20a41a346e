WITH /*include heart_rate_core*/
SELECT patient_id, round_even(avg(heart_rate_bpm), 1) AS mean_bpm, round_even(min(heart_rate_bpm), 1) AS min_bpm,
       round_even(max(heart_rate_bpm), 1) AS max_bpm
FROM series GROUP BY patient_id
