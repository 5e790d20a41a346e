WITH /*include ordered_beats*/,
totals AS (
    SELECT patient_id, count(*) AS beats,
           count(*) FILTER (WHERE origin = 'ventricular') AS ventricular_beats,
           count(*) FILTER (WHERE origin = 'atrial') AS atrial_beats,
           avg((sample_index - before_index) / sampling_rate) AS mean_s,
           max((sample_index - before_index) / sampling_rate) AS pause_s,
           arg_max(before_index, (sample_index - before_index) * 1e12::DOUBLE - before_index) FILTER (WHERE before_index IS NOT NULL) AS pause_index,
           stddev_samp(1000.0::DOUBLE * (sample_index - before_index) / sampling_rate) FILTER (WHERE origin = 'other' AND before_origin = 'other') AS sdnn_ms
    FROM followed GROUP BY patient_id
),
longest AS (SELECT patient_id, max(beats) AS longest FROM runs WHERE origin = 'ventricular' GROUP BY patient_id)
SELECT patient_id, coalesce(beats, 0) AS beats, coalesce(ventricular_beats, 0) AS ventricular_beats, coalesce(atrial_beats, 0) AS atrial_beats,
       100.0::DOUBLE * ventricular_beats / beats AS ventricular_pct, coalesce(longest, 0) AS longest_ventricular_run,
       60 / mean_s AS mean_rate_bpm, pause_s AS longest_pause_s, pause_index, sdnn_ms
FROM records LEFT JOIN totals USING (patient_id) LEFT JOIN longest USING (patient_id)
