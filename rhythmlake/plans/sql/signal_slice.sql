WITH r AS (SELECT patient_id, sampling_rate FROM records WHERE patient_id = (SELECT min(patient_id) FROM records))
SELECT s.sample_index, (s.sample_index - 0 * r.sampling_rate) / r.sampling_rate AS t, s.channel_0 AS mv
FROM signals s JOIN r USING (patient_id)
WHERE s.sample_index >= 0 * r.sampling_rate AND s.sample_index < 10 * r.sampling_rate
