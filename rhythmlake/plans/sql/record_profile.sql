SELECT r.patient_id, CAST(len(r.channel_names) AS INTEGER) AS channels, r.channel_names, r.sampling_rate, r.n_samples,
       r.n_samples / r.sampling_rate / 60.0 AS minutes,
       CAST(coalesce(a.n, 0) AS BIGINT) AS annotation_count
FROM records r
LEFT JOIN (SELECT patient_id, count(*) AS n FROM annotations GROUP BY patient_id) a USING (patient_id)
