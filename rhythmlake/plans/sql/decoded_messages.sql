-- Shared CTEs: broker rows parsed once, each with its rejection reason (NULL when it decodes).
raw_messages AS (
    SELECT "partition", "offset", try(decode("value")) AS txt, "value" IS NULL AS missing
    FROM messages
),
parsed_messages AS (
    SELECT
        "partition", "offset", txt,
        CASE
            WHEN txt IS NULL OR NOT coalesce(json_valid(txt), false) OR try(json_type(txt)) <> 'OBJECT' THEN 'malformed'
        END AS malformed,
        CASE WHEN try(json_type(txt, '$.patient_id')) = 'VARCHAR' THEN try(json_extract_string(txt, '$.patient_id')) END AS patient_id,
        CASE WHEN try(json_type(txt, '$.device_id')) = 'VARCHAR' THEN try(json_extract_string(txt, '$.device_id')) END AS device_id,
        CASE WHEN try(json_type(txt, '$.timestamp')) = 'VARCHAR' THEN try(json_extract_string(txt, '$.timestamp')) END AS "timestamp",
        CASE WHEN try(json_type(txt, '$.sample_index')) IN ('BIGINT', 'UBIGINT') THEN try(CAST(json_extract(txt, '$.sample_index') AS BIGINT)) END AS sample_index,
        CASE WHEN try(json_type(txt, '$.channel_0')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(CAST(json_extract(txt, '$.channel_0') AS DOUBLE)) END AS channel_0,
        CASE WHEN try(json_type(txt, '$.channel_1')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(CAST(json_extract(txt, '$.channel_1') AS DOUBLE)) END AS channel_1,
        CASE WHEN try(json_type(txt, '$.sampling_rate')) IN ('BIGINT', 'UBIGINT') THEN try(CAST(json_extract(txt, '$.sampling_rate') AS INTEGER)) END AS sampling_rate,
        CASE WHEN try(json_type(txt, '$.annotation')) = 'VARCHAR' THEN try(json_extract_string(txt, '$.annotation')) END AS annotation,
        CASE WHEN try(json_type(txt, '$.annotation_label')) = 'VARCHAR' THEN try(json_extract_string(txt, '$.annotation_label')) END AS annotation_label,
        CASE WHEN try(json_type(txt, '$.is_arrhythmia')) = 'BOOLEAN' THEN try(CAST(json_extract(txt, '$.is_arrhythmia') AS BOOLEAN)) END AS is_arrhythmia
    FROM raw_messages
),
classified_messages AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM parsed_messages
),
decoded AS (
    SELECT "partition", "offset", patient_id, device_id, "timestamp", sample_index, channel_0, channel_1, sampling_rate,
           annotation, annotation_label, is_arrhythmia, event_time
    FROM classified_messages
    WHERE malformed IS NULL AND event_time IS NOT NULL
)
