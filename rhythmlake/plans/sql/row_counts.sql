SELECT patient_id, count(*) AS samples FROM signals GROUP BY patient_id
UNION ALL
SELECT NULL, count(*) FROM signals
