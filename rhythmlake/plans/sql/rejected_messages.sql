WITH /*include decoded_messages*/
SELECT "partition", "offset",
       coalesce(malformed, 'bad_timestamp') AS reason,
       txt AS raw
FROM classified_messages
WHERE malformed IS NOT NULL OR event_time IS NULL
