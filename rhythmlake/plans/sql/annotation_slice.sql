WITH r AS (SELECT patient_id, sampling_rate FROM records WHERE patient_id = (SELECT min(patient_id) FROM records))
SELECT a.ordinal, CAST(a.sample_index - 0 * r.sampling_rate AS BIGINT) AS "offset", a.symbol,
       CASE a.symbol WHEN 'V' THEN 'ventricular' WHEN 'A' THEN 'atrial' ELSE 'normal' END AS marker_class
FROM annotations a JOIN r USING (patient_id)
WHERE a.sample_index >= 0 * r.sampling_rate AND a.sample_index < 10 * r.sampling_rate
