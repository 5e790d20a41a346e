WITH /*include ordered_beats*/
SELECT patient_id, origin, start_index, end_index, beats,
       CASE WHEN beats > 1 THEN (beats - 1) * 60.0::DOUBLE * sampling_rate / (end_index - start_index) END AS rate_bpm
FROM runs WHERE origin <> 'other'
