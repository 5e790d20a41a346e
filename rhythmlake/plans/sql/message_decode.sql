WITH /*include decoded_messages*/
SELECT patient_id, device_id, "timestamp", sample_index, channel_0, channel_1, sampling_rate,
       annotation, annotation_label, is_arrhythmia, event_time
FROM decoded
