WITH /*include decoded_messages*/,
arrived AS (
    SELECT d.*, row_number() OVER (PARTITION BY patient_id, sample_index ORDER BY m."timestamp", m.topic, m."partition", m."offset") AS place,
           count(*) OVER (PARTITION BY patient_id, sample_index) AS copies
    FROM decoded d JOIN messages m ON m."partition" = d."partition" AND m."offset" = d."offset"
    WHERE patient_id IS NOT NULL AND sample_index IS NOT NULL
)
SELECT patient_id, sample_index, event_time, channel_0, channel_1, sampling_rate, coalesce(annotation, '') AS annotation, copies,
       coalesce(sample_index - lag(sample_index) OVER (PARTITION BY patient_id ORDER BY sample_index) - 1, 0) AS lost_before
FROM arrived WHERE place = 1
