WITH /*include decoded_messages*/
SELECT CASE WHEN patient_id IS NULL THEN 'no_patient' ELSE 'no_position' END AS reason, count(*) AS messages
FROM decoded WHERE patient_id IS NULL OR sample_index IS NULL GROUP BY reason
